"""Declared table rules and the conform split.

A ``TableSpec`` names a table's required keys, the types of its cast
columns and the reason written beside its quarantined rows.  Conforming a
landed table casts first and then splits: rows with every key present are
conformed, the rest go to quarantine once, however many keys are missing.
The two sides are complementary filters on the same projection, so Spark
pushes the NULL tests down to the scan of each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.casts import cast_columns

REASON_COLUMN = "reason"


@dataclass(frozen=True)
class TableSpec:
    """What conforming one table means."""

    name: str
    keys: tuple[str, ...]
    reason: str
    casts: Mapping[str, str] = field(default_factory=dict)
    # columns later steps read; anything else passes through untouched
    expected: tuple[str, ...] = ()


def any_key_null(keys: Sequence[str]) -> Column:
    """True where at least one required key is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def all_keys_present(keys: Sequence[str]) -> Column:
    """True where every required key is non-NULL (blank text counts as present)."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def null_key_rejects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where any required key is NULL."""
    return df.filter(any_key_null(keys))


def null_key_survivors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where every required key is present; the complement of the rejects."""
    return df.filter(all_keys_present(keys))


def reject_reason(df: DataFrame, reason: str) -> DataFrame:
    """Stamp quarantined rows with their table's reason text."""
    return df.withColumn(REASON_COLUMN, F.lit(reason))


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The landed table with the spec's casts applied in place."""
    return cast_columns(df, spec.casts)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows whose required keys are all present, repeats kept."""
    return null_key_survivors(typed(df, spec), spec.keys)


def quarantine(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows with a missing required key, each once, with the reason."""
    return reject_reason(null_key_rejects(typed(df, spec), spec.keys), spec.reason)


def split(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(conformed, quarantined)``; together they hold every input row once."""
    return conform(df, spec), quarantine(df, spec)


def reject_count_row(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """One row: table_name, rows, rejected, reason, from a single scan."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_key_null(spec.keys)).alias("rejected"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "rejected",
             F.lit(spec.reason).alias("reason"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
