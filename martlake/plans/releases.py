"""Comparison of a newly built star schema with the published one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.quality import union_all
from martlake.operators.star import STAR_TABLES, build_star
from martlake.plans.jobs import conformed_tables, run_concurrently
from martlake.sources.storage import Lake


def build_candidate(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Build the star tables in ``lake`` from its conformed tables, without
    catalog names, so that what is published stays as it is."""
    star = build_star(conformed_tables(spark, lake), clustered=lake.buckets > 0)
    run_concurrently([lambda n=name: lake.replace(star[n], lake.star_path(n)) for name in STAR_TABLES])
    return {name: lake.read(spark, lake.star_path(name)) for name in STAR_TABLES}


def row_digest(df: DataFrame) -> list[Column]:
    """A 64-bit and a 32-bit hash that equal rows share.  Spark's hashes skip
    NULLs, so which columns are NULL is hashed as well."""
    values = [x for c in df.columns for x in (df[c].isNull(), df[c])]
    return [F.xxhash64(*values).alias("digest_0"), F.hash(*values).alias("digest_1")]


def table_digest(df: DataFrame) -> tuple:
    """Number of rows and sums of their hashes: the same for tables that hold
    the same rows in any order.  Nothing but these sums is shuffled."""
    hashes = df.select(*row_digest(df))
    return tuple(hashes.agg(F.count(F.lit(1)), *(F.sum(F.col(c).cast("decimal(20,0)")) for c in hashes.columns)).first())


def rows_changed(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """One row: published_rows, candidate_rows, removed_rows and added_rows.

    Tables compare as bags of whole rows: a row found more often in one of
    them counts by the difference.  Only hashes and counts are shuffled, added
    up per task before.
    """
    def digests(df: DataFrame, side: int) -> DataFrame:
        return df.select(*row_digest(df), F.lit(1 - side).alias("old"), F.lit(side).alias("new"))

    rows = (digests(published, 0).unionByName(digests(candidate.select(*published.columns), 1))
            .groupBy("digest_0", "digest_1").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    sums = {"published_rows": F.col("old"), "candidate_rows": F.col("new"),
            "removed_rows": F.greatest(F.col("old") - F.col("new"), F.lit(0)),
            "added_rows": F.greatest(F.col("new") - F.col("old"), F.lit(0))}
    return rows.agg(*(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()))


def release_diff(published: Mapping[str, DataFrame], candidate: Mapping[str, DataFrame]) -> DataFrame:
    """Rows removed and added per table of a release."""
    return union_all([rows_changed(published[name], candidate[name]).select(F.lit(name).alias("table_name"), "*")
                      for name in published])
