"""Moving a lake to another storage format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.plans.jobs import (SUMMARY_SCHEMA, conform_job, landed_tables, run_concurrently, stored_tables,
                                 transform_job)
from martlake.plans.releases import rows_changed, table_digest
from martlake.sources.storage import Lake


class CopyDiffers(RuntimeError):
    """A copied table does not hold what its original holds."""


def check_copy(original: DataFrame, copy: DataFrame, name: str) -> None:
    """Stop unless both tables have the same columns, types and rows."""
    if original.dtypes != copy.dtypes:
        raise CopyDiffers(f"{name}: columns {original.dtypes} became {copy.dtypes}")
    if table_digest(original) != table_digest(copy):
        found = rows_changed(original, copy).first()
        raise CopyDiffers(f"{name}: {found.removed_rows} rows lost, {found.added_rows} rows added")


def copy_lake(spark: SparkSession, old: Lake, new: Lake, prefix: str) -> None:
    """Copy every table of ``old`` into ``new``, in the format of ``new``, and
    check each copy against its original."""
    targets = stored_tables(new, prefix)

    def move(table: tuple[str, str], path: str) -> None:
        original = old.read(spark, path)
        new.replace(original, targets[table])
        check_copy(original, new.read(spark, targets[table]), "/".join(table))

    run_concurrently([lambda t=table, p=path: move(t, p) for table, path in stored_tables(old, prefix).items()])


def migrate_lake(spark: SparkSession, old: Lake, new: Lake, prefix: str) -> DataFrame:
    """Copy a lake, then conform and transform once more in the new one, whose
    star tables take over the catalog names ``<prefix>_<name>``.

    ``old`` is only read.  The two lakes need different catalog prefixes if
    they are bucketed.  Returns layer, table_name and rows of the new lake.
    """
    if old.root.rstrip("/") == new.root.rstrip("/"):
        raise ValueError("a lake can't be migrated into its own folder")
    copy_lake(spark, old, new, prefix)
    conform_job(spark, landed_tables(spark, new, prefix), new)
    transform_job(spark, new, prefix)
    tables = stored_tables(new, prefix)
    rows = run_concurrently([lambda p=path: new.read(spark, p).count() for path in tables.values()])
    return spark.createDataFrame([(*table, n) for table, n in zip(tables, rows)], SUMMARY_SCHEMA)
