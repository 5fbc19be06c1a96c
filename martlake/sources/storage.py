"""Layered table storage: landing, conformed, quarantine and star layers.

A ``Lake`` maps a layer and table name to a folder under one root and reads
and writes whole tables there.  Replaced layers use Spark's overwrite mode;
quarantine tables only ever grow by appends, and an append whose columns
differ from the stored table is refused rather than silently mixing schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from martlake.session import scratch_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Most stored bytes are ids in hexadecimal digits, which Zstandard halves and Spark's default for Parquet doesn't.
COMPRESSION = {"parquet": "zstd", "orc": "zstd"}


class SchemaMismatch(ValueError):
    """An append would change the columns of an existing table."""


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of the table stored at ``path``."""
    return spark.read.format(fmt).load(path)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """Schema of the table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back, so that later steps neither repeat its work nor depend on the
    executors that did it.  Shuffle files of the write are freed at once."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def table_writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    """A writer for ``df`` as a stored table."""
    writer = df.write.format(fmt)
    return writer.option("compression", COMPRESSION[fmt]) if fmt in COMPRESSION else writer


def overwrite_sink(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``df``."""
    table_writer(df, fmt).mode("overwrite").save(path)


def append_sink(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``, creating it when absent, even
    with zero rows.  Refuses an append whose column names or types differ."""
    existing = stored_schema(df.sparkSession, path, fmt)
    if existing is not None:
        have = [(f.name, f.dataType.simpleString()) for f in existing.fields]
        new = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        if have != new:
            raise SchemaMismatch(
                f"refusing to append to {path}: stored columns {have}, new columns {new}")
    table_writer(df, fmt).mode("append").save(path)


def external_table_sink(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Replace the data at ``path`` and register it under catalog ``name``.

    The table is external: dropping the name later keeps the files.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {quote_name(name)}")
    table_writer(df, fmt).option("path", path).mode("overwrite").saveAsTable(name)


def move_into_place(spark: SparkSession, staged: str, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with the one stored at ``staged``,
    a folder of the same file system, without writing its rows again."""
    overwrite_sink(table_scan(spark, staged, fmt).limit(0), path, fmt)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(staged)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in fs.listStatus(folder):
        name = file.getPath().getName()
        if name.startswith("part-") and not fs.rename(file.getPath(), new_path(path, name)):
            raise OSError(f"{file.getPath()} can't be moved to {path}")


def register_external(spark: SparkSession, name: str, path: str,
                      fmt: str = "parquet") -> DataFrame:
    """Attach an existing folder to the catalog as external table ``name``
    without rewriting any data."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {quote_name(name)}")
    return spark.catalog.createTable(name, path=path, source=fmt)


def point_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make catalog table ``name`` show the folder ``path``.

    An existing table with the same columns is pointed there in one step, so
    that readers never miss the name.
    """
    if spark.catalog.tableExists(name) and spark.table(name).schema == table_scan(spark, path, fmt).schema:
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        register_external(spark, name, path, fmt)


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str,
                   view_prefix: str = "") -> DataFrame:
    """Run ``sql`` with each frame visible as a temporary view.

    ``view_prefix`` keeps the views apart from other names in the session.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    return spark.sql(sql)


def catalog_query(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """A published table by catalog name, or the result of a SQL query."""
    text = name_or_sql.strip()
    if " " in text or "\n" in text:
        return spark.sql(text)
    return spark.table(text)


def bucketed_table_sink(df: DataFrame, name: str, path: str, key: str, buckets: int,
                        fmt: str = "parquet") -> None:
    """Replace the data at ``path`` with ``df`` hash-bucketed and sorted on
    ``key``, registered as external catalog table ``name``.

    Readers that go through the catalog name join and group on ``key``
    without shuffling the table again.  Rows are first repartitioned on the
    key, so each task writes one file per bucket.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {quote_name(name)}")
    (table_writer(df.repartition(buckets, key), fmt).bucketBy(buckets, key).sortBy(key)
     .option("path", path).mode("overwrite").saveAsTable(name))


@dataclass(frozen=True)
class Lake:
    """Folders of the stored layers under one root.

    With ``buckets`` set, conformed tables keyed by order are also stored
    bucketed on ``order_id`` and registered as ``<catalog_prefix>_<name>``,
    so that later joins and rollups on orders reuse that layout.
    """

    root: str
    fmt: str = "parquet"
    buckets: int = 0
    catalog_prefix: str = "lake"

    def catalog_name(self, layer: str, name: str) -> str:
        return f"{self.catalog_prefix}_{layer}_{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def landing_path(self, name: str) -> str:
        return self.path("landing", name)

    def conformed_path(self, name: str) -> str:
        return self.path("conformed", name)

    def qa_path(self, name: str) -> str:
        return self.path("qa", f"{name}_qa")

    def star_path(self, name: str) -> str:
        return self.path("star", name)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return table_scan(spark, path, self.fmt)

    def replace(self, df: DataFrame, path: str) -> None:
        overwrite_sink(df, path, self.fmt)

    def append(self, df: DataFrame, path: str) -> None:
        append_sink(df, path, self.fmt)
