"""Tables compared as bags of rows, and what building a release shuffles."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from martlake.operators.star import join_items_products
from martlake.plans.jobs import replace_conformed
from martlake.plans.marketplace import ORDER_REVIEWS
from martlake.plans.releases import rows_changed
from martlake.session import scratch_dir
from martlake.sources.storage import Lake

SCHEMA = "a string, b string, c double, d array<string>"


def test_rows_count_by_the_difference(spark):
    old = [("x", None, 1.0, ["p"]), ("x", None, 1.0, ["p"]), (None, "x", 1.0, ["p"]), ("y", "y", None, None), (None,) * 4]
    new = [("x", None, 1.0, ["p"]), (None, "x", 1.0, ["p"]), (None, "x", 1.0, ["p"]), ("y", "y", None, []), (None,) * 4, ("z", "", 0.0, ["p", "q"])]
    def key(row):
        return repr(row)

    gone, come = Counter(map(key, old)) - Counter(map(key, new)), Counter(map(key, new)) - Counter(map(key, old))
    a, b = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    assert tuple(rows_changed(a, b.select("d", "c", "b", "a")).first()) == (5, 6, gone.total(), come.total())
    assert tuple(rows_changed(a, a).first()) == (5, 5, 0, 0)
    assert tuple(rows_changed(a.limit(0), b).first()) == (0, 6, 0, 6)


def test_conforming_reviews_shuffles_no_texts(spark):
    spec = ORDER_REVIEWS.spec
    reviews = spark.createDataFrame([("r1", "o1", 5, "a"), ("r2", "o2", 1, "b")], "review_id string, order_id string, review_score int, text string")
    lake = Lake(scratch_dir(spark, "lake"), buckets=3, catalog_prefix="texts")
    replace_conformed(reviews, spec, lake)
    assert not spark.catalog.tableExists(lake.catalog_name("conformed", spec.name))
    assert sorted(map(tuple, lake.read(spark, lake.conformed_path(spec.name)).collect())) == sorted(map(tuple, reviews.collect()))


def test_items_are_not_shuffled_by_product(spark):
    items = spark.createDataFrame([("o1", "p1"), ("o2", "p2"), ("o3", None)], "order_id string, product_id string")
    products = spark.createDataFrame([("p1", 2.0, 1.0, 2.0, 3.0), ("p1", 4.0, 1.0, 1.0, 1.0)], "product_id string, product_weight_g float, product_length_cm float, product_height_cm float, product_width_cm float")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_items_products(items, products)
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            joined.explain()
        rows = {tuple(r) for r in joined.select("order_id", "product_weight_g", "product_volume_cm3").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan.getvalue()
    assert rows == {("o1", 2.0, 6.0), ("o1", 4.0, 1.0), ("o2", None, None), ("o3", None, None)}
