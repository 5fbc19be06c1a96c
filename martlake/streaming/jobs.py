"""Streaming pipelines over arriving CSV files.

Sinks are Parquet folders.  Append-only results use Spark's file sink, whose
commit log makes them exactly-once across restarts.  Results that change as
late rows arrive (hourly counts, running totals, current order state) are
kept as streaming state; each micro-batch writes only the keys it changed,
with ``foreachBatch``, into a folder named after the batch id, so a batch
replayed after a failure rewrites the same folder.  ``latest_per_key`` reads
the current result: for each key, its row from the newest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.order_state import progress_key
from martlake.operators.quality import conform, quarantine
from martlake.plans.marketplace import ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from martlake.sources.landing import load_date_stamp
from martlake.streaming.files import csv_file_stream, run


def land_orders_stream(spark: SparkSession, folder: str, landing_path: str,
                       checkpoint: str, loading_date: str, trigger: dict | None = None):
    """Land arriving order files, stamped with the load date, exactly once."""
    rows = load_date_stamp(csv_file_stream(spark, folder, ORDERS.columns), loading_date)
    writer = (rows.writeStream.format("parquet").option("path", landing_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, trigger)


def conform_items_stream(spark: SparkSession, folder: str, conformed_path: str,
                         qa_path: str, checkpoint: str, trigger: dict | None = None):
    """Conform arriving item files: typed survivors to one sink, rejects with
    their reason to the quarantine sink.  Two queries, each exactly-once."""
    rows = csv_file_stream(spark, folder, ORDER_ITEMS.columns)
    spec = ORDER_ITEMS.spec
    good = (conform(rows, spec).writeStream.format("parquet").option("path", conformed_path)
            .option("checkpointLocation", f"{checkpoint}/conformed").outputMode("append"))
    bad = (quarantine(rows, spec).writeStream.format("parquet").option("path", qa_path)
           .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"))
    return run(good, trigger), run(bad, trigger)


def _write_changes(path: str):
    """foreachBatch writer storing a batch's changed rows under
    ``path/batch=<id>``; replaying a batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current result of a change-log sink: each key's row from its newest batch."""
    changes = spark.read.parquet(path)
    cols = [c for c in changes.columns if c not in keys and c != "batch"]
    newest = changes.groupBy(*keys).agg(
        F.max(F.struct("batch", *[F.col(c) for c in cols])).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's zone is."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_orders_stream(spark: SparkSession, folder: str, result_path: str,
                         checkpoint: str, trigger: dict | None = None):
    """Distinct orders per UTC purchase hour, updated as late rows arrive.

    No watermark: a row may arrive any time later and still count, so the
    (hour, order) pairs seen so far are kept as deduplication state.
    """
    rows = conform(csv_file_stream(spark, folder, ORDERS.columns), ORDERS.spec)
    hours = (rows.filter(F.col("order_purchase_timestamp").isNotNull())
             .select(utc_hour(F.col("order_purchase_timestamp")).alias("hour"),
                     "order_id")
             .dropDuplicates(["hour", "order_id"]))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_write_changes(result_path))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def seller_revenue_stream(spark: SparkSession, folder: str, result_path: str,
                          checkpoint: str, trigger: dict | None = None):
    """Running item count and revenue per seller over arriving item files."""
    rows = conform(csv_file_stream(spark, folder, ORDER_ITEMS.columns), ORDER_ITEMS.spec)
    totals = rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"),
                                           F.sum("price").alias("revenue"))
    writer = (totals.writeStream.outputMode("update").foreachBatch(_write_changes(result_path))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def low_review_alerts_stream(spark: SparkSession, folder: str, alert_path: str,
                             checkpoint: str, trigger: dict | None = None):
    """One alert per (review_id, order_id) with a score of 1 or 2, holding the
    lowest score and the earliest creation date that have arrived.

    The log at ``alert_path`` only grows: a pair is written when it appears
    and again only when a later file lowers its score or date.  Read it with
    ``latest_per_key``.
    """
    rows = conform(csv_file_stream(spark, folder, ORDER_REVIEWS.columns), ORDER_REVIEWS.spec)
    alerts = rows.filter(F.col("review_score").isin(1, 2)).groupBy("review_id", "order_id").agg(
        F.min("review_score").alias("review_score"),
        F.min("review_creation_date").alias("review_creation_date"))
    writer = (alerts.writeStream.outputMode("update").foreachBatch(_write_changes(alert_path))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)


def order_state_stream(spark: SparkSession, folder: str, result_path: str,
                       checkpoint: str, trigger: dict | None = None):
    """Current state of every order as order rows arrive; an older state that
    arrives late never replaces a more progressed one."""
    rows = conform(csv_file_stream(spark, folder, ORDERS.columns), ORDERS.spec)
    best = rows.groupBy("order_id").agg(F.max(progress_key(rows)).alias("_best"))
    cols = [c for c in rows.columns if c != "order_id"]
    state = best.select("order_id", *[F.col(f"_best.row.{c}").alias(c) for c in cols])
    writer = (state.writeStream.outputMode("update").foreachBatch(_write_changes(result_path))
              .option("checkpointLocation", checkpoint))
    return run(writer, trigger)
