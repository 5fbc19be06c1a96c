"""Product recommendations for carts, learned from past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.plans.baskets import basket_items, pair_counts
from martlake.plans.context import Marketplace

TELLING_BASKET = 100  # products; larger baskets don't tell which of them go together


def recommended(baskets: DataFrame, k: int = 10, most: int = TELLING_BASKET) -> DataFrame:
    """The best ``k`` further products for every product of ``baskets``
    (distinct order_id, product_id): product_id, rank, recommended_id.

    Products that share most baskets with it come first, at equal counts those
    in more baskets.  The products in most baskets of all fill the list up.
    Baskets of more than ``most`` products count for that only, so that the
    work grows with the number of baskets.  With too few products, all others
    are listed.
    """
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    popular = counts.orderBy(F.desc("baskets"), "product_id").limit(k + 1)
    # k + 1 names at most; one may be the product itself
    names = popular.agg(F.array_sort(F.collect_list(F.struct((-F.col("baskets")).alias("n"), "product_id"))).alias("p")).first().p
    telling = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n").between(2, most)).select("order_id")
    pairs = pair_counts(baskets.join(telling, "order_id"), min_baskets=1)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other")),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other")))).alias("pair"), "orders")
    order = Window.partitionBy("pair.product_id").orderBy(F.desc("orders"), F.desc("baskets"), "pair.other")
    best = (both.join(counts.withColumnRenamed("product_id", "other"), F.col("pair.other") == F.col("other"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .groupBy(F.col("pair.product_id").alias("product_id"))
            .agg(F.array_sort(F.collect_list(F.struct("rank", "pair.other"))).alias("best")))
    known = F.coalesce("best.other", F.array().cast("array<string>"))
    fill = F.array(*(F.lit(row.product_id) for row in names)).cast("array<string>")
    chosen = F.slice(F.array_except(F.array_union(known, fill), F.array("product_id")), 1, k)
    return (counts.select("product_id").join(best, "product_id", "left")
            .select("product_id", F.posexplode(chosen).alias("rank", "recommended_id"))
            .withColumn("rank", F.col("rank") + 1))


def hit_rate(recommendations: DataFrame, baskets: DataFrame) -> tuple[int, float]:
    """Cases and share of hits.  A case is a product that has recommendations
    and isn't alone in its basket; a hit is one with another product of the
    basket among them."""
    shared = baskets.join(baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("order_id"), "order_id")
    lists = recommendations.groupBy("product_id").agg(F.collect_set("recommended_id").alias("listed"))
    listed = shared.join(lists, "product_id").select("order_id", "product_id", F.explode("listed").alias("recommended_id"))
    found = shared.select("order_id", F.col("product_id").alias("recommended_id"), F.lit(1).alias("hit"))
    cases = listed.join(found, ["order_id", "recommended_id"], "left").groupBy("order_id", "product_id").agg(F.max("hit").alias("hit"))
    row = cases.agg(F.count(F.lit(1)).alias("cases"), F.count("hit").alias("hits")).first()
    return row.cases, row.hits / max(row.cases, 1)


def dated_baskets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct products of every order with its earliest purchase time (bought)."""
    m = Marketplace(spark, raw_dir)
    orders = m.orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("bought"))
    return basket_items(m.items).join(orders, "order_id")


def cart_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten further products for each product sold before 2024."""
    return recommended(dated_baskets(spark, raw_dir).filter(F.col("bought") < F.lit("2024-01-01T00:00:00Z").cast("timestamp"))
                       .select("order_id", "product_id"))
