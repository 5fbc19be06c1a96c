"""The pipeline stages: ingest, conform, transform, and the full refresh.

Each stage takes the caller's session and a ``Lake``; stages share data only
through stored tables, so any stage can be re-run on its own.  Row counts
are read back from the written Parquet files, whose footers hold them, so
counting never re-reads column data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.quality import TableSpec, conform, quarantine
from martlake.operators.star import STAR_TABLES, build_star
from martlake.plans.marketplace import TABLES, SourceTable, landing_name
from martlake.sources.csv_split import parts_scan
from martlake.sources.landing import (check_delivery, load_date_stamp, source_completeness,
                                      source_manifest)
from martlake.sources.storage import (Lake, bucketed_table_sink, external_table_sink, quote_name,
                                     stored_schema)

SUMMARY_SCHEMA = "layer string, table_name string, rows bigint"


# Tables of one stage are independent; their jobs are submitted concurrently
# so small tables do not leave the cluster idle while a large one runs.
STAGE_PARALLELISM = 4


def run_concurrently(tasks: Sequence[Callable[[], object]],
                     parallelism: int = STAGE_PARALLELISM) -> list[object]:
    """Run independent Spark actions from a few driver threads; results keep
    the order of ``tasks`` and the first failure is raised."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class MissingColumns(ValueError):
    """A landed table lacks columns that conforming or publishing needs."""


class StageStopped(RuntimeError):
    """A refresh was asked to stop after a given stage."""


def _write_counted(df: DataFrame, write, path: str, fmt: str = "parquet") -> int:
    """Run ``write(df)`` and return the row count of what landed at ``path``."""
    write(df)
    return df.sparkSession.read.format(fmt).load(path).count()


def required_landing_names(prefix: str) -> list[str]:
    return [landing_name(t, prefix) for t in TABLES]


def ingest_job(spark: SparkSession, delivery_dir: str, lake: Lake, prefix: str,
               loading_date: str) -> DataFrame:
    """Check the delivery, then land every CSV file as an all-string table.

    Fails before writing anything when a required file is missing or
    duplicated, or when extra files that give one table differ in columns; such
    files are landed together.  Large files are read by many tasks.  Returns one
    row per landed table: table_name, rows, loading_date.
    """
    manifest = source_manifest(spark, delivery_dir, prefix)
    files = manifest.select("table_name", "path", "bytes").collect()
    check_delivery(source_completeness(manifest, required_landing_names(prefix)))
    parts: dict[str, list[tuple[str, int]]] = {}
    for f in sorted(files, key=lambda r: (r.table_name, r.path)):
        parts.setdefault(f.table_name, []).append((f.path, f.bytes))
    scans = dict(zip(parts, run_concurrently([lambda n=name: parts_scan(spark, parts[n]) for name in parts])))

    def land(name: str) -> int:
        path = lake.landing_path(name)
        return _write_counted(load_date_stamp(scans[name], loading_date), lambda d: lake.replace(d, path), path, lake.fmt)

    counts = run_concurrently([lambda n=name: land(n) for name in scans])
    out = [(name, rows, loading_date) for name, rows in zip(scans, counts)]
    return spark.createDataFrame(out, "table_name string, rows bigint, loading_date string")


def land_parts(spark: SparkSession, folder: str, lake: Lake, name: str, loading_date: str) -> DataFrame:
    """Land all CSV files of ``folder`` as the one table ``name``, replacing it.

    Fails before writing anything when the files' columns differ.  Returns the
    landed table.
    """
    files = source_manifest(spark, folder, name).select("path", "bytes").orderBy("path").collect()
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    lake.replace(load_date_stamp(parts_scan(spark, [tuple(f) for f in files]), loading_date), lake.landing_path(name))
    return lake.read(spark, lake.landing_path(name))


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    return [c for c in spec.expected if c not in df.columns]


def conform_table(spark: SparkSession, landed: DataFrame, spec: TableSpec,
                  lake: Lake) -> tuple[int, int]:
    """Append the table's rejects to its quarantine table, then replace its
    conformed table.  Returns (conformed rows, rejected rows)."""
    missing = missing_columns(landed, spec)
    if missing:
        raise MissingColumns(f"{spec.name}: missing columns {missing}")
    qa_path, kept_path = lake.qa_path(spec.name), lake.conformed_path(spec.name)
    before = lake.read(spark, qa_path).count() if stored_schema(spark, qa_path, lake.fmt) else 0
    rejected = _write_counted(quarantine(landed, spec), lambda d: lake.append(d, qa_path),
                              qa_path, lake.fmt) - before
    kept = _write_counted(conform(landed, spec), lambda d: replace_conformed(d, spec, lake), kept_path, lake.fmt)
    return kept, rejected


def replace_conformed(df: DataFrame, spec: TableSpec, lake: Lake) -> None:
    """Replace a conformed table, bucketed if the lake stores it that way."""
    path = lake.conformed_path(spec.name)
    if lake.buckets and is_bucketed(spec):
        bucketed_table_sink(df, lake.catalog_name("conformed", spec.name), path, BUCKET_KEY, lake.buckets, lake.fmt)
    else:
        lake.replace(df, path)


def conform_job(spark: SparkSession, landed: Mapping[str, DataFrame], lake: Lake,
                tables: Sequence[SourceTable] = TABLES) -> DataFrame:
    """Conform every landed table, keyed by conform name.

    All tables are checked for their expected columns before anything is
    written.  Returns table_name, conformed_rows, rejected_rows.
    """
    problems = {t.spec.name: missing_columns(landed[t.spec.name], t.spec) for t in tables}
    problems = {k: v for k, v in problems.items() if v}
    if problems:
        raise MissingColumns(f"landing tables lack expected columns: {problems}")
    results = run_concurrently(
        [lambda t=t: conform_table(spark, landed[t.spec.name], t.spec, lake) for t in tables])
    out = [(t.spec.name, kept, rejected) for t, (kept, rejected) in zip(tables, results)]
    return spark.createDataFrame(
        out, "table_name string, conformed_rows bigint, rejected_rows bigint")


def landed_tables(spark: SparkSession, lake: Lake, prefix: str) -> dict[str, DataFrame]:
    """Landing tables of a lake keyed by conform name."""
    return {t.spec.name: lake.read(spark, lake.landing_path(landing_name(t, prefix)))
            for t in TABLES}


# Conformed tables whose first required key is this column are bucketed on it
# when the lake asks for buckets: orders and their items and payments.  Reviews
# are not, since that would shuffle their texts, while joins need only scores.
BUCKET_KEY = "order_id"


def is_bucketed(spec: TableSpec) -> bool:
    return spec.keys[0] == BUCKET_KEY


def _stored_at(spark: SparkSession, name: str, path: str) -> bool:
    """Whether the catalog table ``name`` exists and keeps its data at ``path``."""
    if not spark.catalog.tableExists(name):
        return False
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").filter("col_name = 'Location'").first()
    def plain(location: str) -> str:
        return location.removeprefix("file:").replace("//", "/").rstrip("/")
    return place is not None and plain(place.data_type) == plain(path)


def conformed_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Conformed tables of a lake keyed by conform name; bucketed ones are
    read through the catalog so their layout is known to the planner, if the
    catalog's table is this lake's own."""
    out = {}
    for t in TABLES:
        name = lake.catalog_name("conformed", t.spec.name)
        if lake.buckets and is_bucketed(t.spec) and _stored_at(spark, name, lake.conformed_path(t.spec.name)):
            out[t.spec.name] = spark.table(name)
        else:
            out[t.spec.name] = lake.read(spark, lake.conformed_path(t.spec.name))
    return out


def transform_job(spark: SparkSession, lake: Lake, prefix: str) -> DataFrame:
    """Build the star tables from the conformed layer, replace each folder
    and register it as external catalog table ``<prefix>_<name>``.
    Returns table_name, rows."""
    star = build_star(conformed_tables(spark, lake), clustered=lake.buckets > 0)
    counts = run_concurrently([
        lambda n=name: _write_counted(star[n], lambda d: external_table_sink(
            d, f"{prefix}_{n}", lake.star_path(n), lake.fmt), lake.star_path(n), lake.fmt)
        for name in STAR_TABLES])
    return spark.createDataFrame(list(zip(STAR_TABLES, counts)), "table_name string, rows bigint")


STAGES = ("ingest", "conform", "transform")


def full_refresh(spark: SparkSession, delivery_dir: str, lake: Lake, prefix: str,
                 loading_date: str, stop_after: str | None = None) -> DataFrame:
    """Ingest, conform and transform in order on one session.

    A failing stage raises and later stages never start.  ``stop_after``
    names a stage after which the run ends early by raising
    ``StageStopped``, as an operator would stop a run between stages.
    Returns layer, table_name, rows for every table written.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}")
    summary: list[tuple[str, str, int]] = []
    landed = ingest_job(spark, delivery_dir, lake, prefix, loading_date)
    summary += [("landing", r.table_name, r.rows) for r in landed.collect()]
    if stop_after == "ingest":
        raise StageStopped("stopped after ingest")
    conformed = conform_job(spark, landed_tables(spark, lake, prefix), lake)
    for r in conformed.collect():
        summary += [("conformed", r.table_name, r.conformed_rows),
                    ("qa", r.table_name, r.rejected_rows)]
    if stop_after == "conform":
        raise StageStopped("stopped after conform")
    published = transform_job(spark, lake, prefix)
    summary += [("star", r.table_name, r.rows) for r in published.collect()]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def stored_tables(lake: Lake, prefix: str) -> dict[tuple[str, str], str]:
    """Folder of every table that a full refresh stores, by layer and table
    name; the names are the same in the landing, conformed and qa layers."""
    return ({("landing", t.spec.name): lake.landing_path(landing_name(t, prefix)) for t in TABLES}
            | {("conformed", t.spec.name): lake.conformed_path(t.spec.name) for t in TABLES}
            | {("qa", t.spec.name): lake.qa_path(t.spec.name) for t in TABLES}
            | {("star", name): lake.star_path(name) for name in STAR_TABLES})


def layer_counts(spark: SparkSession, lake: Lake, prefix: str) -> DataFrame:
    """Row counts of every stored table of a lake, read back from storage:
    layer, table_name, rows."""
    frames = []
    for t in TABLES:
        frames.append(("landing", landing_name(t, prefix), lake.landing_path(landing_name(t, prefix))))
        frames.append(("conformed", t.spec.name, lake.conformed_path(t.spec.name)))
        frames.append(("qa", t.spec.name, lake.qa_path(t.spec.name)))
    frames += [("star", n, lake.star_path(n)) for n in STAR_TABLES]
    parts = [lake.read(spark, path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
             for layer, name, path in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
