"""Lakes and their stages beyond the plain case: other formats, neighbours
under one prefix, other session clocks and repeated deliveries.  All rows are
made up for the tests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from martlake.functions.casts import cast_timestamp
from martlake.plans import jobs, upserts
from martlake.plans.conform import raw_tables
from martlake.plans.marketplace import BY_SOURCE
from martlake.session import scratch_dir
from martlake.sources.storage import Lake


def test_two_lakes_under_one_prefix_and_format_orc(spark, sf0001):
    landed = raw_tables(spark, sf0001)
    spec = BY_SOURCE["shop_orders"].spec
    first, second = (Lake(scratch_dir(spark, "lake"), fmt="orc", buckets=2, catalog_prefix="twice") for _ in range(2))
    jobs.conform_job(spark, landed, first)
    kept, rejected = jobs.conform_table(spark, landed[spec.name], spec, first)
    again = jobs.conform_table(spark, landed[spec.name], spec, first)
    assert again == (kept, rejected)
    jobs.conform_table(spark, landed[spec.name].limit(9), spec, second)
    assert jobs.conformed_tables(spark, first)[spec.name].count() == kept


def test_timestamps_cast_in_worker_threads_are_utc(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        with ThreadPoolExecutor(1) as pool:
            seconds = pool.submit(lambda: df.select(F.unix_timestamp(cast_timestamp("t"))).first()[0]).result()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == 1704164645


ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
          "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
          "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")


def test_newer_delivery_wins_between_equally_progressed_rows(spark):
    root = scratch_dir(spark, "orders")

    def deliver(order: str, status: str, estimate: str) -> None:
        row = spark.createDataFrame([(order, status, estimate)], "o string, s string, e string").selectExpr(
            "o", "'c'", "s", "timestamp '2024-01-01'", "null", "null", "null", "to_timestamp(e)")
        upserts.apply_delivery(spark, root, spark.createDataFrame(row.rdd, ORDERS))

    deliver("a", "shipped", "2024-02-09")
    deliver("a", "shipped", "2024-02-05")
    deliver("a", "created", "2024-02-20")
    # a version whose write was cut short has no completion mark
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=9")
    rows = upserts.current_orders(spark, root).collect()
    assert [(r.order_status, r.order_estimated_delivery_date.day) for r in rows] == [("shipped", 5)]
