"""File streams: CSV files arriving in a folder, read with a declared schema.

Every job here keeps a checkpoint folder; stopping a query at any point and
starting it again with the same checkpoint neither loses nor repeats rows.
Jobs run with the ``availableNow`` trigger by default (process what has
arrived, then stop), which suits scheduled runs; pass ``trigger`` to run
continuously instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_STREAM_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE"}


def string_schema(columns: Sequence[str]) -> T.StructType:
    """All-string schema for the columns of a delivered file."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def csv_file_stream(spark: SparkSession, folder: str, columns: Sequence[str],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the CSV files arriving in ``folder``; each file is read once."""
    reader = spark.readStream.schema(string_schema(columns)).options(**CSV_STREAM_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def run(writer, trigger: dict | None = None):
    """Start a configured ``DataStreamWriter``; with the default trigger,
    wait until every file that has arrived is processed."""
    trig = trigger or {"availableNow": True}
    query = writer.trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
    return query
