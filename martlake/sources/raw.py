"""Reading raw extract tables stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The raw extract ``name`` under ``raw_dir`` (``<raw_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
