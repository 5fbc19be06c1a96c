"""Exact ranks and percentiles without funnelling a group into one task.

A plain window ordered over a whole table, or over one large group, sorts
every row in a single task.  Here ties are first collapsed to one row per
(group, value) with a count; each group's distinct values are then cut
into buckets at approximate quantiles, the buckets' totals give exact
offsets, and a window per (group, bucket) finishes the running count.  A
hot value costs one row, and a hot group is spread over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def data_sized_buckets(df: DataFrame) -> int:
    """As many buckets as the session has shuffle partitions, which grow with
    the data a session is set up for, and ``DEFAULT_BUCKETS`` at least."""
    return max(DEFAULT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL (NULL is a group too)."""
    cols = list(cols)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def value_counts_below(df: DataFrame, groups: Sequence[str], value: str,
                       buckets: int | None = None) -> DataFrame:
    """Per (groups, value): ``cnt`` rows holding it and ``below`` rows of the
    same group with a strictly smaller value, plus ``n`` rows in the group.

    NULL values are ignored.  Exact for any data; the approximate quantiles
    only decide how work is split, by default into ``data_sized_buckets``.
    """
    groups, buckets = list(groups), buckets or data_sized_buckets(df)
    accuracy = max(1000, 10 * buckets)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt")))
    probs = [i / buckets for i in range(1, buckets)]
    if groups:
        cuts = counts.groupBy(*groups).agg(F.percentile_approx(value, probs, accuracy).alias("_cuts"))
        keyed = join_null_safe(counts, cuts, groups)
    else:
        # one group: its few cut points come back as a literal array
        found = counts.agg(F.percentile_approx(value, probs, accuracy)).first()[0] or []
        keyed = counts.withColumn("_cuts", F.array(*[F.lit(c) for c in found]).cast(
            f"array<{counts.schema[value].dataType.simpleString()}>"))
        counts, groups = counts.withColumn("_all", F.lit(0)), ["_all"]
        keyed = keyed.withColumn("_all", F.lit(0))
    keyed = keyed.withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    by_bucket = keyed.groupBy(*groups, "_bucket").agg(F.sum("cnt").alias("_bucket_rows"))
    w_groups = Window.partitionBy(*groups)
    offsets = by_bucket.select(
        *groups, "_bucket",
        (F.sum("_bucket_rows").over(w_groups.orderBy("_bucket")) - F.col("_bucket_rows"))
        .alias("_offset"),
        F.sum("_bucket_rows").over(w_groups).alias("n"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(value)
    ranked = keyed.withColumn("_before", F.sum("cnt").over(within) - F.col("cnt"))
    out = (join_null_safe(ranked, offsets, [*groups, "_bucket"])
           .select(*groups, value, "cnt",
                   (F.col("_offset") + F.col("_before")).alias("below"), "n"))
    return out.drop("_all")


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                      quantiles: dict[str, float],
                      buckets: int | None = None) -> DataFrame:
    """Per group: ``n`` and, for each named q, the smallest value v such that
    at least ceil(q × n) of the group's values are ≤ v."""
    groups = list(groups)
    if not groups:
        out = exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value,
                                quantiles, buckets)
        return out.drop("_all")
    ranked = value_counts_below(df, groups, value, buckets)
    reached = F.col("below") + F.col("cnt")
    aggs = [F.min(F.when(reached >= F.ceil(F.lit(q) * F.col("n")), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return ranked.groupBy(*groups).agg(F.max("n").alias("n"), *aggs)


def dense_ranks(df: DataFrame, groups: Sequence[str], value: str, rank: str = "rank",
                buckets: int | None = None) -> DataFrame:
    """``df`` with the dense rank of ``value`` in its group, 1 for the highest.

    Rows whose value is NULL are left out.  Values are joined back to their
    ranks, so ``df`` must give the same values each time it is computed.
    """
    distinct = df.select(*groups, value).distinct()
    ranks = value_counts_below(distinct, groups, value, buckets).select(
        *groups, value, (F.col("n") - F.col("below")).cast("int").alias(rank))
    return join_null_safe(df, ranks, [*groups, value])


def consecutive_gaps(df: DataFrame, groups: Sequence[str], value: str,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: ``n`` values, their ``lo`` and ``hi``, and ``max_gap``, the
    largest difference between consecutive values in sorted order (NULL
    when n < 2).  The mean consecutive gap is (hi − lo) / (n − 1).

    Each group's values are cut into buckets at approximate quantiles; gaps
    inside a bucket come from a window over that bucket only, and gaps
    across buckets from each bucket's smallest and largest value, so no task
    sorts a whole group.  ``value`` must be numeric.
    """
    groups = list(groups)
    vals = df.filter(F.col(value).isNotNull()).select(*groups, value)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = vals.groupBy(*groups).agg(F.percentile_approx(value, probs, 1000).alias("_cuts"))
    keyed = join_null_safe(vals, cuts, groups).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    within = Window.partitionBy(*groups, "_bucket").orderBy(value)
    inner = (keyed.withColumn("_gap", F.col(value) - F.lag(value).over(within))
             .groupBy(*groups, "_bucket").agg(
                 F.count(F.lit(1)).alias("_n"), F.min(value).alias("_lo"),
                 F.max(value).alias("_hi"), F.max("_gap").alias("_inner_gap")))
    across = Window.partitionBy(*groups).orderBy("_bucket")
    joined = inner.withColumn("_cross_gap", F.col("_lo") - F.lag("_hi").over(across))
    return joined.groupBy(*groups).agg(
        F.sum("_n").cast("bigint").alias("n"), F.min("_lo").alias("lo"), F.max("_hi").alias("hi"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("max_gap"))
