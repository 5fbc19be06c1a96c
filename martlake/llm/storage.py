"""Intermediate tables that every executor can read, and names for columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlake.session import scratch_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, longer where ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back, so that later steps neither repeat its work nor depend on the
    executors that did it.  Shuffle files of the write are freed at once.

    Parquet is written and read thousands of rows at a time, however large
    they are.  ``rows_per_file`` bounds that for rows of many megabytes.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
