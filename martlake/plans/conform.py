"""Conform-layer jobs over a folder of raw extract tables.

Each function takes a session and the folder holding the raw tables
(``<name>.parquet`` per table) and returns a DataFrame.  Jobs that write
keep their lake in a fresh folder under the session's shared checkpoint
root, so repeated runs never touch each other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.casts import cast_failed
from martlake.operators.quality import conform, reject_count_row, union_all
from martlake.plans.jobs import conform_job, conform_table, landed_tables
from martlake.plans.marketplace import (BY_SOURCE, TABLES, SourceTable,
                                        landing_name)
from martlake.session import scratch_dir
from martlake.sources.landing import LOADING_DATE, load_date_stamp
from martlake.sources.raw import raw_table
from martlake.sources.storage import Lake

DEFAULT_PREFIX = "shop"


def conformed(spark: SparkSession, raw_dir: str, source: str) -> DataFrame:
    """Conformed rows of one raw table, computed on the fly (no write)."""
    table = BY_SOURCE[source]
    return conform(raw_table(spark, raw_dir, source), table.spec)


def conformed_all(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All nine conformed tables keyed by conform name."""
    return {t.spec.name: conformed(spark, raw_dir, t.source) for t in TABLES}


def new_lake(spark: SparkSession) -> Lake:
    """A lake in a fresh folder whose order-keyed conformed tables are
    bucketed on order_id, one bucket per shuffle partition."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Lake(scratch_dir(spark, "lake"), buckets=buckets, catalog_prefix=DEFAULT_PREFIX)


def _conform_one(spark: SparkSession, raw_dir: str, table: SourceTable) -> DataFrame:
    lake = Lake(scratch_dir(spark, "lake"), catalog_prefix=DEFAULT_PREFIX)
    conform_table(spark, raw_table(spark, raw_dir, table.source), table.spec, lake)
    return lake.read(spark, lake.conformed_path(table.spec.name))


def conform_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conform customers into a new lake; returns the stored conformed table."""
    return _conform_one(spark, raw_dir, BY_SOURCE["customers"])


def conform_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["geolocation"])


def conform_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["order_items"])


def conform_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["order_payments"])


def conform_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["order_reviews"])


def conform_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["shop_orders"])


def conform_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["category_translation"])


def conform_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["products"])


def conform_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _conform_one(spark, raw_dir, BY_SOURCE["sellers"])


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The nine raw tables keyed by conform name."""
    return {t.spec.name: raw_table(spark, raw_dir, t.source) for t in TABLES}


def conform_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conform all nine tables into a new lake: table_name, conformed_rows,
    rejected_rows."""
    return conform_job(spark, raw_tables(spark, raw_dir), new_lake(spark))


def reject_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and would-be rejects per raw table, without writing anything."""
    return union_all([reject_count_row(raw_table(spark, raw_dir, t.source), t.spec, t.source)
                      for t in TABLES])


def count_rows(frames: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Row counts of several frames keyed by (table_name, measure), pivoted to
    one row per table_name with one column per measure."""
    parts = [df.select(F.lit(table).alias("table_name"), F.lit(measure).alias("measure"))
             for (table, measure), df in frames.items()]
    measures = list(dict.fromkeys(m for _, m in frames))
    counted = (union_all(parts).groupBy("table_name")
               .agg(*[F.count_if(F.col("measure") == m).alias(m) for m in measures]))
    # tables without rows are reported too
    spark = counted.sparkSession
    names = spark.createDataFrame([(t,) for t in dict.fromkeys(t for t, _ in frames)], "table_name string")
    return names.join(counted, "table_name", "left").fillna(0, measures)


def _stored_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    frames = {}
    for t in TABLES:
        frames[(t.spec.name, "conformed_rows")] = lake.read(spark, lake.conformed_path(t.spec.name))
        frames[(t.spec.name, "qa_rows")] = lake.read(spark, lake.qa_path(t.spec.name))
    return count_rows(frames)


def conform_rerun(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conform the same landing tables twice into one lake; returns the stored
    counts: conformed rows (replaced) and quarantine rows (accumulated)."""
    lake = new_lake(spark)
    landed = raw_tables(spark, raw_dir)
    conform_job(spark, landed, lake)
    conform_job(spark, landed, lake)
    return _stored_counts(spark, lake)


def land_frames(frames: dict[str, DataFrame], lake: Lake, prefix: str,
                loading_date: str) -> None:
    """Land raw frames keyed by conform name as ``<prefix>_<stem>`` tables."""
    by_name = {t.spec.name: t for t in TABLES}
    for name, df in frames.items():
        lake.replace(load_date_stamp(df, loading_date),
                     lake.landing_path(landing_name(by_name[name], prefix)))


QA_HISTORY_DATES = ("2024-07-01", "2024-07-02")


def quarantine_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Quarantined rows per table, load date and reason across all QA tables."""
    parts = [lake.read(spark, lake.qa_path(t.spec.name))
             .select(F.lit(t.spec.name).alias("table_name"), LOADING_DATE, "reason")
             for t in TABLES]
    return (union_all(parts).groupBy("table_name", LOADING_DATE, "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def qa_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land and conform the raw tables once per load date into one lake, then
    summarise the accumulated quarantine tables."""
    lake = new_lake(spark)
    for day in QA_HISTORY_DATES:
        land_frames(raw_tables(spark, raw_dir), lake, DEFAULT_PREFIX, day)
        conform_job(spark, landed_tables(spark, lake, DEFAULT_PREFIX), lake)
    return quarantine_summary(spark, lake)


LANDING_CHECK_NAMES = {"shop_orders": "orders", "category_translation": "prod_cat_translation"}


def schema_check(landed: DataFrame, table_name: str, expected: tuple[str, ...]) -> DataFrame:
    """Per column of ``expected`` ∪ actual: 'ok', 'missing' or 'extra'."""
    actual = landed.columns
    rows = [(table_name, c, "ok" if c in actual else "missing") for c in expected]
    rows += [(table_name, c, "extra") for c in actual if c not in expected]
    return landed.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, status string")


def landing_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each landed table's columns with those later steps use."""
    parts = []
    for t in TABLES:
        landed = load_date_stamp(raw_table(spark, raw_dir, t.source), "1970-01-01")
        name = LANDING_CHECK_NAMES.get(t.source, t.source)
        parts.append(schema_check(landed, name, t.spec.expected))
    return union_all(parts)


def landing_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write each raw table back with exact repeated rows removed; report
    rows in, rows out and rows dropped per table."""
    lake = new_lake(spark)
    frames = {}
    for t in TABLES:
        df = raw_table(spark, raw_dir, t.source)
        path = lake.path("dedup", t.source)
        lake.replace(df.distinct(), path)
        frames[(t.source, "rows_in")] = df
        frames[(t.source, "rows_out")] = lake.read(spark, path)
    return count_rows(frames).select(
        "table_name", "rows_in", "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("dropped"))


def bad_value_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct raw value a conform cast turns NULL, with its row count."""
    parts = []
    for t in TABLES:
        if not t.spec.casts:
            continue
        df = raw_table(spark, raw_dir, t.source)
        # one row per (column, raw value) through a single stack over the cast columns
        cols = list(t.spec.casts)
        pairs = F.explode(F.array(*[
            F.when(cast_failed(F.col(c), t.spec.casts[c]),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c in cols]))
        failed = df.select(pairs.alias("p")).filter(F.col("p").isNotNull())
        parts.append(failed.select(F.lit(t.source).alias("table_name"),
                                   "p.column_name", "p.raw_value"))
    return (union_all(parts).groupBy("table_name", "column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("rows")))


def value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table and column: rows, NULLs, blanks, distinct values, cast
    failures and the longest value in characters."""
    parts = []
    for t in TABLES:
        df = raw_table(spark, raw_dir, t.source)
        # unpivot to (column, value) so every column is profiled by one aggregation
        cols = df.columns
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
            for c in cols])).alias("p")).select("p.column_name", "p.v")
        fails = F.lit(False)
        for c, kind in t.spec.casts.items():
            fails = F.when(F.col("column_name") == c, cast_failed(F.col("v"), kind)).otherwise(fails)
        parts.append(long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.count_if(F.col("v").isNotNull()
                       & F.col("v").rlike(r"(?U)^\s*$")).alias("blank_count"),
            F.count_distinct("v").alias("distinct_count"),
            F.count_if(fails).alias("cast_failures"),
            F.max(F.char_length("v")).alias("max_length"),
        ).select(F.lit(t.source).alias("table_name"), "column_name", "rows", "null_count",
                 "blank_count", "distinct_count", "cast_failures", "max_length"))
    # columns of tables without rows are reported too
    names = spark.createDataFrame([(t.source, c) for t in TABLES for c in raw_table(spark, raw_dir, t.source).columns],
                                  "table_name string, column_name string")
    return names.join(union_all(parts), ["table_name", "column_name"], "left").fillna(
        0, ["rows", "null_count", "blank_count", "distinct_count", "cast_failures"])


def _quarantine_one(spark: SparkSession, raw_dir: str, table: SourceTable) -> DataFrame:
    lake = Lake(scratch_dir(spark, "lake"), catalog_prefix=DEFAULT_PREFIX)
    conform_table(spark, raw_table(spark, raw_dir, table.source), table.spec, lake)
    return lake.read(spark, lake.qa_path(table.spec.name))


def quarantine_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conform customers into a new lake; returns its stored quarantine table."""
    return _quarantine_one(spark, raw_dir, BY_SOURCE["customers"])


def quarantine_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["geolocation"])


def quarantine_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["order_items"])


def quarantine_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["order_payments"])


def quarantine_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["order_reviews"])


def quarantine_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["shop_orders"])


def quarantine_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["category_translation"])


def quarantine_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["products"])


def quarantine_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _quarantine_one(spark, raw_dir, BY_SOURCE["sellers"])
