"""Basket analysis: products bought together, co-purchase PageRank and the
most sold products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.operators.graphs import basket_pagerank, connected_components
from martlake.plans.context import Marketplace

# Products of a basket are compared in blocks of about this size, so that a
# very large basket is spread over many tasks.
BLOCK_PRODUCTS = 64


def basket_items(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs with a product: the baskets."""
    return items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def pair_counts(baskets: DataFrame, min_baskets: int = 2,
                block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Unordered product pairs (product_a < product_b) held together by at
    least ``min_baskets`` baskets, with that number of baskets.

    A product in fewer baskets than that can't be in such a pair and is
    dropped first.  The rest is one self-join.  A basket of more than
    ``block`` products is cut into blocks by a hash of the product, and every
    two blocks meet under a key of their own.
    """
    common = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= min_baskets).select("product_id")
    kept = baskets.join(common, "product_id")
    sizes = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    cut = kept.join(sizes, "order_id").withColumn("own", F.pmod(F.hash("product_id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = cut.select("order_id", F.col("own").alias("i"), every.alias("j"), F.col("product_id").alias("product_a"))
    b = cut.select("order_id", F.col("own").alias("j"), every.alias("i"), F.col("product_id").alias("product_b"))
    return (a.join(b, ["order_id", "i", "j"]).filter("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_baskets))


def basket_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    m = Marketplace(spark, raw_dir)
    return pair_counts(basket_items(m.items))


def copurchase_pagerank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PageRank of products in the co-purchase graph (damping 0.85)."""
    m = Marketplace(spark, raw_dir)
    baskets = basket_items(m.items).select(F.col("order_id").alias("basket"),
                                           F.col("product_id").alias("item"))
    return basket_pagerank(baskets).select(F.col("item").alias("product_id"), "rank")


def approx_top_products(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """The k most sold products by item rows.

    Counts are combined map-side per product, so they are exact at no more
    cost than a sketch; the top k is taken with a distributed ordered take.
    """
    m = Marketplace(spark, raw_dir)
    counts = (m.items.filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items")))
    top = counts.orderBy(F.desc("est_items"), F.asc("product_id")).limit(k)
    # the window orders only the k rows already taken
    rank = F.row_number().over(Window.orderBy(F.desc("est_items"), F.asc("product_id")))
    return top.select("product_id", rank.cast("int").alias("rank"), "est_items")


def seller_customer_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected communities of sellers and buying persons linked by purchases."""
    m = Marketplace(spark, raw_dir)
    orders = m.order_entities.select("order_id", "customer_id")
    people = (m.orders_with_person.select("order_id", "person"))
    items = m.items.join(orders, "order_id", "inner").select("order_id", "seller_id").distinct()
    linked = items.join(people, "order_id", "left")
    sellers = linked.select(F.concat(F.lit("s:"), "seller_id").alias("node")).distinct()
    edges = (linked.filter(F.col("person").isNotNull())
             .select(F.concat(F.lit("s:"), "seller_id").alias("src"),
                     F.concat(F.lit("p:"), "person").alias("dst")).distinct())
    comps = connected_components(edges)
    # sellers of orders without a person have no edge: each is its own community
    lonely = sellers.join(comps, "node", "left_anti").select("node", F.col("node").alias("component"))
    return comps.unionByName(lonely)
