"""Large CSV files read by many tasks, also with line breaks inside quotes.

Spark reads a CSV file whose fields may span lines in one task, because a
line break alone doesn't show whether a record ends there.  The number of
quotes before it does.  So quotes are counted per block of the file first,
which tells for every block whether it starts inside a quoted field.  Each
task then joins the lines of its block to records.  A record that goes on in
later blocks is put together from one piece per block.  Files in which every
line is a record need none of that.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.sources.landing import CSV_OPTIONS, csv_scan
from martlake.sources.storage import quote_name

PIECES = "file string, block long, begins boolean, ends boolean, record string"


class UnlikeParts(ValueError):
    """Parts of one table differ in their columns."""


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of the files with their file and the start of their block."""
    return spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _quotes() -> Column:
    return F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))


def _records_are_lines(spark: SparkSession, path: str) -> bool:
    """Whether no record of the file spans lines.  Lines that CSV readers treat
    in different ways, blank ones and those with carriage returns, don't count
    as records."""
    unlike = (_quotes() % 2 == 1) | F.col("value").contains("\r") | F.col("value").rlike(r"^[\x00-\x20]+$")
    return _lines(spark, [path]).filter(unlike).isEmpty()


def _blocks(lines: DataFrame) -> DataFrame:
    """For every block, whether it starts and whether it ends inside a quoted field."""
    quotes = _quotes()
    until = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    return (lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", ((until - F.col("quotes")) % 2 == 1).alias("starts_inside"), (until % 2 == 1).alias("ends_inside")))


def _pieces(lines: DataFrame) -> DataFrame:
    """Records of each block, without the header.  ``begins`` and ``ends`` tell
    whether a record's first and last line are in the block."""
    def records(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place, held, begins, inside = None, [], True, False
        for batch in rows:
            for file, block, line, starts_inside in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file, block) != place:
                    if held:
                        yield *place, begins, False, "\n".join(held)
                    place, held, begins, inside = (file, block), [], not starts_inside, starts_inside
                    header = block == 0
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    if not header:
                        yield *place, begins, True, "\n".join(held)
                    held, begins, header = [], True, False
        if held:
            yield *place, begins, False, "\n".join(held)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
        held, size = [], 0
        for record in records(rows):
            held.append(record)
            size += len(record[-1])
            if size > 1_000_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names=names)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names=names)

    names = [field.split()[0] for field in PIECES.split(", ")]
    return lines.select("file", "block", "value", "starts_inside").mapInArrow(batches, PIECES)


def split_csv_scan(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The records of CSV files with the same header, ``columns``, each as a string.

    Files are read in blocks of ``spark.sql.files.maxPartitionBytes``, and the
    rows don't depend on where these begin.  Returns what ``csv_scan`` returns.
    """
    lines = _lines(spark, paths)
    blocks = F.broadcast(_blocks(lines))  # one row per block
    whole = _pieces(lines.join(blocks, ["file", "block"])).filter("begins AND ends").select("record")
    # only blocks that a record crosses into or out of are read for its pieces
    cut = _pieces(lines.join(blocks.filter("starts_inside OR ends_inside"), ["file", "block"])).filter("NOT (begins AND ends)")
    first = F.last(F.when(F.col("begins"), F.col("block")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("block", "begins"))
    joined = cut.withColumn("first", first).groupBy("file", "first").agg(
        F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"))
    records = whole.unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
    schema = ", ".join(f"{quote_name(c.replace('.', '_'))} string" for c in columns)
    fields = F.from_csv(F.regexp_replace("record", "\r$", ""), schema, CSV_OPTIONS)
    return records.filter(~F.col("record").isin("", "\r")).select(fields.alias("fields")).select("fields.*").toDF(*columns)


def _header(spark: SparkSession, path: str) -> tuple[tuple[str, ...], bool]:
    """Column names of a file and whether its lines end in a carriage return."""
    line = spark.read.option("lineSep", "\n").text(path).first().value
    return tuple(next(csv.reader([line.removeprefix("\ufeff").removesuffix("\r")]))), line.endswith("\r")


def parts_scan(spark: SparkSession, files: Sequence[tuple[str, int]], block_bytes: int | None = None) -> DataFrame:
    """One table from its CSV files, given as path and size in bytes.

    Columns are matched by header name.  Raises ``UnlikeParts`` before reading
    any record if a file lacks a column that another one has.  Files of more
    than ``block_bytes`` (by default, what Spark gives one task) are read by
    many tasks.  So are files with carriage returns, because the reader for
    small files adds these to line breaks inside fields.
    """
    if block_bytes is None:
        block_bytes = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    found = {path: _header(spark, path) for path, _ in files}
    headers = {path: header for path, (header, _) in found.items()}
    columns = next(iter(headers.values()))
    unlike = {path: sorted(set(columns) ^ set(header)) for path, header in headers.items() if set(header) != set(columns)}
    if unlike:
        raise UnlikeParts(f"parts differ in columns: {unlike}")
    scans = []
    for header in dict.fromkeys(headers.values()):
        alike = [(path, size) for path, size in files if headers[path] == header]
        large = [path for path, size in alike if size > block_bytes or found[path][1]]
        small = [path for path, _ in alike if path not in large]
        lines = [path for path in large if _records_are_lines(spark, path)]
        spanning = [path for path in large if path not in lines]
        scans += [csv_scan(spark, lines, multiLine="false", lineSep="\n").toDF(*header)] if lines else []
        scans += [split_csv_scan(spark, spanning, header)] if spanning else []
        scans += [csv_scan(spark, small)] if small else []
    out = scans[0].select(*map(quote_name, columns))
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out
