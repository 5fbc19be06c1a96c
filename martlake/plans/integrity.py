"""Referential-integrity and uniqueness reports over the conformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.quality import union_all
from martlake.plans.context import Marketplace

# child table, child column, parent table, parent key column
RELATIONSHIPS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)

SOURCE_OF = {"orders": "shop_orders"}


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str, name: str) -> DataFrame:
    """child_rows, orphan_rows and orphan_keys of one relationship.

    Child values are counted per distinct value first, so a value repeated
    on many rows crosses the join once.
    """
    values = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(key).alias("v")).filter(F.col("v").isNotNull()).distinct() \
        .withColumn("matched", F.lit(True))
    return _summarise(values.withColumn("relationship", F.lit(name)),
                      keys.withColumn("relationship", F.lit(name)))


def _summarise(values: DataFrame, keys: DataFrame) -> DataFrame:
    joined = values.join(keys, ["relationship", "v"], "left")
    unmatched = F.col("matched").isNull()
    return joined.groupBy("relationship").agg(
        F.sum("n").cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(unmatched).alias("orphan_keys"),
    )


def _tagged(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(relationship, value) rows from one scan of ``df``, one per listed
    (relationship, column) pair with a non-NULL value."""
    tags = F.explode(F.array(*[F.struct(F.lit(rel).alias("relationship"), F.col(col).alias("v"))
                               for rel, col in pairs]))
    return df.select(tags.alias("t")).select("t.relationship", "t.v").filter(F.col("v").isNotNull())


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per relationship of the star schema: child rows with a value, those
    matching no parent row and their distinct values.

    Each conformed table is scanned once as a child and once as a parent,
    whatever the number of relationships it takes part in; child values are
    counted per (relationship, value) before the single join with the
    parents' distinct keys.
    """
    m = Marketplace(spark, raw_dir)
    as_child, as_parent = {}, {}
    for child, col, parent, key in RELATIONSHIPS:
        name = f"{child}.{col}>{parent}"
        as_child.setdefault(child, []).append((name, col))
        as_parent.setdefault(parent, []).append((name, key))
    values = union_all([_tagged(m.table(SOURCE_OF.get(t, t)), pairs)
                        for t, pairs in as_child.items()]) \
        .groupBy("relationship", "v").agg(F.count(F.lit(1)).alias("n"))
    keys = union_all([_tagged(m.table(SOURCE_OF.get(t, t)), pairs)
                      for t, pairs in as_parent.items()]).distinct() \
        .withColumn("matched", F.lit(True))
    # relationships without a single child value are reported too
    names = spark.createDataFrame([(name,) for pairs in as_child.values() for name, _ in pairs], "relationship string")
    return names.join(_summarise(values, keys), "relationship", "left").fillna(0).select(
        "relationship", "child_rows", "orphan_rows", "orphan_keys")


NATURAL_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix",),
}


def duplicates(df: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """rows, distinct_keys, repeated_keys and exact_repeat_rows of one table."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    key_stats = per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.lit(None).cast("bigint").alias("distinct_rows"))
    distinct_rows = df.distinct().agg(
        *[F.lit(None).cast("bigint").alias(c) for c in ("rows", "distinct_keys", "repeated_keys")],
        F.count(F.lit(1)).alias("distinct_rows"))
    # two one-row aggregates combined by a union and a max, not a join
    both = key_stats.unionByName(distinct_rows).agg(
        *[F.max(c).alias(c) for c in ("rows", "distinct_keys", "repeated_keys", "distinct_rows")])
    return both.select(F.lit(name).alias("table_name"),
                       F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                       "distinct_keys", "repeated_keys",
                       (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows"))
                       .cast("bigint").alias("exact_repeat_rows"))


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Marketplace(spark, raw_dir)
    return union_all([duplicates(m.table(SOURCE_OF.get(n, n)), keys, n)
                      for n, keys in NATURAL_KEYS.items()])
