"""Delivery manifests, CSV landing and the stored layers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martlake.plans import jobs
from martlake.session import scratch_dir
from martlake.sources.storage import Lake, SchemaMismatch, append_sink, overwrite_sink


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_append_creates_empty_table_and_refuses_other_columns(spark):
    path = f"{tempfile.mkdtemp(prefix='qa-')}/t_qa"
    empty = spark.createDataFrame([], "a string, reason string")
    append_sink(empty, path)
    assert spark.read.parquet(path).count() == 0
    append_sink(spark.createDataFrame([("x", "r")], "a string, reason string"), path)
    append_sink(spark.createDataFrame([("y", "r")], "a string, reason string"), path)
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(SchemaMismatch):
        append_sink(spark.createDataFrame([("x", 1)], "a string, reason int"), path)


def test_conform_twice_replaces_and_accumulates(spark, sf0001):
    from martlake.plans.conform import raw_tables

    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    landed = raw_tables(spark, sf0001)
    first = {r.table_name: r for r in jobs.conform_job(spark, landed, lake).collect()}
    snapshot = spark.read.parquet(lake.conformed_path("order_items")).collect()
    jobs.conform_job(spark, landed, lake)
    for name, r in first.items():
        assert spark.read.parquet(lake.conformed_path(name)).count() == r.conformed_rows
        assert spark.read.parquet(lake.qa_path(name)).count() == 2 * r.rejected_rows
    again = spark.read.parquet(lake.conformed_path("order_items")).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, snapshot), key=repr)


def test_conform_stops_on_missing_column(spark, sf0001):
    from martlake.plans.conform import raw_tables

    landed = raw_tables(spark, sf0001)
    landed["orders"] = landed["orders"].drop("order_status")
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    with pytest.raises(jobs.MissingColumns, match="order_status"):
        jobs.conform_job(spark, landed, lake)
    assert not os.path.exists(f"{lake.root}/conformed")


def test_dropping_published_table_keeps_files(spark, sf0001):
    from martlake.plans.star import publish_star

    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    counts = {r.table_name: r.rows for r in publish_star(spark, sf0001, lake, "t1").collect()}
    assert spark.table("t1_fact_orders").count() == counts["fact_orders"]
    spark.sql("DROP TABLE t1_fact_orders")
    assert spark.read.parquet(lake.star_path("fact_orders")).count() == counts["fact_orders"]
    assert spark.read.parquet(lake.star_path("dim_product")).select(F.count("*")).first()[0] == \
        counts["dim_product"]


def test_schema_check_statuses(spark):
    from martlake.plans.conform import schema_check

    # a made-up landed table: one expected column missing, one extra column
    landed = spark.createDataFrame([("1", "x", "2024-07-01")],
                                   "seller_id string, seller_city string, loading_date string")
    rows = {r.column_name: r.status for r in schema_check(
        landed, "sellers", ("seller_id", "seller_zip_code_prefix", "seller_city")).collect()}
    assert rows == {"seller_id": "ok", "seller_zip_code_prefix": "missing", "seller_city": "ok",
                    "loading_date": "extra"}


def test_stored_hexadecimal_ids_take_about_half_their_length(spark):
    rows = spark.range(20_000).selectExpr("md5(string(id)) AS id")
    path = scratch_dir(spark, "ids")
    overwrite_sink(rows, path)
    size = spark.read.format("binaryFile").load(f"{path}/part-*").selectExpr("sum(length)").first()[0]
    assert size < 0.65 * 32 * 20_000
