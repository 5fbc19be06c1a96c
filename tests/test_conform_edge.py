"""A hand-worked marketplace: quarantine, facts and dimensions row by row.

All rows are made up for the test; columns not given are NULL.
"""

from __future__ import annotations

import pytest

from martlake.operators import star
from martlake.operators.quality import conform, quarantine
from martlake.plans.marketplace import BY_SOURCE, TABLES


def frame(spark, source, rows, given):
    cols = BY_SOURCE[source].columns
    full = [tuple(dict(zip(given, r)).get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "shop_orders": frame(spark, "shop_orders", [("o1", "c1"), ("o2", "c2"), ("o3", None)],
                             ["order_id", "customer_id"]),
        "order_items": frame(spark, "order_items", [
            ("o1", "1", "p1", "s1", "10.5", "1.25"), ("o1", "2", "p1", "s2", "abc", "0.75"),
            ("o1", "3", None, None, "99", "9"), ("o3", "1", "p9", "s1", "4", "1")],
            ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]),
        "order_payments": frame(spark, "order_payments", [
            ("o1", "voucher", "1", "5"), ("o1", "voucher", "2.9", "7.5"), ("o2", None, "1", "3")],
            ["order_id", "payment_type", "payment_installments", "payment_value"]),
        "order_reviews": frame(spark, "order_reviews", [("r1", "o1", "5"), ("r2", "o1", "x"),
                                                        (None, "o2", "1")],
                               ["review_id", "order_id", "review_score"]),
        "products": frame(spark, "products", [("p1", "cat_a", "2", "3", "4"),
                                              ("p2", "cat_b", "2", None, "4")],
                          ["product_id", "product_category_name", "product_length_cm",
                           "product_height_cm", "product_width_cm"]),
        "category_translation": frame(spark, "category_translation", [("cat_a", "a")],
                                      ["product_category_name", "product_category_name_english"]),
        "customers": frame(spark, "customers", [("c1", "01037"), ("c2", "1037")],
                           ["customer_id", "customer_zip_code_prefix"]),
        "sellers": frame(spark, "sellers", [("s1", "01037"), ("s2", None)],
                         ["seller_id", "seller_zip_code_prefix"]),
        "geolocation": frame(spark, "geolocation", [("01037", "-23.5", "-46.5"),
                                                    ("01037", "-23.5", "-46.5"), (None, "0", "0")],
                             ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]),
    }


@pytest.fixture(scope="module")
def conformed(raw):
    return {t.spec.name: conform(raw[t.source], t.spec) for t in TABLES}


def test_quarantine_counts_and_reasons(raw):
    counts = {t.spec.name: quarantine(raw[t.source], t.spec).collect() for t in TABLES}
    assert {k: len(v) for k, v in counts.items()} == {
        "customers": 0, "geolocation": 1, "order_items": 1, "order_payments": 0,
        "order_reviews": 1, "orders": 1, "category_translation": 0, "products": 0, "sellers": 0}
    assert counts["order_items"][0]["reason"] == "order/cust/seller id null"
    assert counts["orders"][0]["reason"] == "order or customer id null"


def test_split_is_exact(raw):
    for t in TABLES:
        df = raw[t.source]
        assert conform(df, t.spec).count() + quarantine(df, t.spec).count() == df.count()


def test_fact_order_items(conformed):
    rows = star.fact_order_items(conformed["order_items"], conformed["orders"],
                                 conformed["products"]).collect()
    assert len(rows) == 3
    o1 = sorted([r for r in rows if r.order_id == "o1"], key=lambda r: r.order_item_id)
    assert [r.product_volume_cm3 for r in o1] == [24.0, 24.0]
    assert o1[1].price is None
    o3 = [r for r in rows if r.order_id == "o3"][0]
    assert o3.order_status is None and o3.customer_id is None and o3.product_weight_g is None


def test_fact_orders(conformed):
    rows = {r.order_id: r for r in star.fact_orders(
        conformed["orders"], conformed["order_items"], conformed["order_reviews"],
        conformed["order_payments"]).collect()}
    assert set(rows) == {"o1", "o2"}
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1.qty_products, o1.qty_distinct_products, o1.qty_distinct_sellers) == (2, 1, 2)
    assert (o1.ct_reviews, o1.avg_review_score) == (2, 5.0)
    assert (o1.ct_payment_types, o1.payment_types) == (1, ["voucher", "voucher"])
    assert (o1.payment_installments, o1.total_payment) == (3, 12.5)
    assert (o1.order_total, o1.order_freight_total) == (10.5, 2.0)
    assert (o2.qty_products, o2.qty_distinct_products, o2.ct_reviews, o2.order_total) == \
        (None, None, None, None)
    assert (o2.ct_payment_types, o2.payment_types, o2.payment_installments, o2.total_payment) == \
        (0, [], 1, 3.0)


def test_dimensions_fan_out(conformed):
    cust = star.dim_customer(conformed["customers"], conformed["geolocation"]).collect()
    assert sorted((r.customer_id, r.geolocation_lat) for r in cust) == \
        [("c1", -23.5), ("c1", -23.5), ("c2", None)]
    sell = star.dim_seller(conformed["sellers"], conformed["geolocation"]).collect()
    assert sorted((r.seller_id, r.geolocation_lat is None) for r in sell) == \
        [("s1", False), ("s1", False), ("s2", True)]
    prod = star.dim_product(conformed["products"], conformed["category_translation"]).collect()
    assert sorted((r.product_id, r.product_category_name_english) for r in prod) == \
        [("p1", "a"), ("p2", None)]
