"""Merging order deliveries into a current-state orders table.

Plain Parquet has no in-place MERGE, so each merge writes a new version
folder of the table (``<root>/v=<n>``) from the previous version and the
delivery; the path being read is never overwritten, and readers take the
newest complete version.  Per order the most progressed row wins (see
``martlake.operators.order_state``); between equally progressed rows the
newer delivery wins, so a delivery that repeats an order in an older state
never rolls it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.order_state import progress_key

VERSION = "v"


def merge_orders(current: DataFrame | None, delivery: DataFrame, delivery_no: int) -> DataFrame:
    """The current-state table after applying one delivery of conformed order rows."""
    incoming = delivery.withColumn("_delivery", F.lit(delivery_no))
    both = incoming if current is None else current.unionByName(incoming)
    cols = [c for c in both.columns if c != "order_id"]
    key = progress_key(both, F.col("_delivery").alias("delivery"))
    best = both.groupBy("order_id").agg(F.max(key).alias("_best"))
    return best.select("order_id", *[F.col(f"_best.row.{c}").alias(c) for c in cols])


def latest_version(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version whose write was completed, which
    Spark marks by a ``_SUCCESS`` file; 0 and None if there is none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{VERSION}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    last = max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=0)
    return last, spark.read.parquet(f"{root}/{VERSION}={last}") if last else None


def apply_delivery(spark: SparkSession, root: str, delivery: DataFrame) -> int:
    """Merge ``delivery`` into the newest version under ``root`` and write the
    next version; returns its number."""
    last, current = latest_version(spark, root)
    merged = merge_orders(current, delivery, last + 1)
    merged.write.mode("overwrite").parquet(f"{root}/{VERSION}={last + 1}")
    return last + 1


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the current-state table, without bookkeeping columns."""
    _, current = latest_version(spark, root)
    return current.drop("_delivery")
