"""Per-order rollups of items, reviews and payments.

Each rollup groups one child table by ``order_id`` before it meets the
orders, so that the three child tables never multiply one another.  All
three leave their output hash-partitioned on ``order_id``, which the joins
in the order fact reuse without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_item_rollup(items: DataFrame, clustered: bool = False) -> DataFrame:
    """Per order: item rows with a product, distinct products and sellers,
    sums of price and freight, latest shipping limit.

    Unclustered input uses Spark's distinct aggregation: rows are combined
    map-side per (order, product, seller) and hashed on all three before a
    final exchange of per-order partial counts, so even an order holding a
    large share of all items is spread over many tasks.  Input already
    bucketed on ``order_id`` (``clustered=True``) takes nested aggregations
    on (order, product) and (order, seller) that need no shuffle at all.
    """
    if not clustered:
        return items.groupBy("order_id").agg(
            F.count("product_id").alias("qty_products"),
            F.count_distinct("product_id").alias("qty_distinct_products"),
            F.count_distinct("seller_id").alias("qty_distinct_sellers"),
            F.sum("price").alias("order_total"),
            F.sum("freight_value").alias("order_freight_total"),
            F.max("shipping_limit_date").alias("shipping_limit_date"),
        )
    per_product = items.groupBy("order_id", "product_id").agg(
        F.count("product_id").alias("n"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.max("shipping_limit_date").alias("limit"))
    products = per_product.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("qty_products"),
        F.count("product_id").alias("qty_distinct_products"),
        F.sum("price").alias("order_total"),
        F.sum("freight").alias("order_freight_total"),
        F.max("limit").alias("shipping_limit_date"))
    sellers = items.groupBy("order_id", "seller_id").agg(F.lit(1).alias("_one")).groupBy(
        "order_id").agg(F.count("seller_id").alias("qty_distinct_sellers"))
    return products.join(sellers, "order_id", "inner").select(
        "order_id", "qty_products", "qty_distinct_products", "qty_distinct_sellers",
        "order_total", "order_freight_total", "shipping_limit_date")


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: review rows (NULL scores included) and the mean score."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("ct_reviews"),
        F.avg("review_score").alias("avg_review_score"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: distinct payment types, the sorted bag of types, instalment
    and value sums.

    Payments are first combined per (order, type), so no group ever holds
    more entries than the order has distinct types; the bag is rebuilt from
    the per-type counts.  Both steps combine rows map-side before they
    shuffle; on input bucketed on ``order_id`` neither step shuffles.
    """
    per_type = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_installments").alias("installments"),
        F.sum("payment_value").alias("value"),
    )
    typed = F.when(F.col("payment_type").isNotNull(),
                   F.struct("payment_type", F.col("n").cast("int").alias("n")))
    per_order = per_type.groupBy("order_id").agg(
        F.count("payment_type").alias("ct_payment_types"),
        F.sort_array(F.collect_list(typed)).alias("type_counts"),
        F.sum("installments").alias("payment_installments"),
        F.sum("value").alias("total_payment"),
    )
    bag = F.flatten(F.transform("type_counts",
                                lambda t: F.array_repeat(t["payment_type"], t["n"])))
    return per_order.select("order_id", "ct_payment_types",
                            bag.alias("payment_types"),
                            "payment_installments", "total_payment")
