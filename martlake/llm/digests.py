"""Text fingerprints that stay alike when a text changes a little.

Hashed byte triplets are counted in buckets.  A bucket's code says in which
quartile of all buckets its count lies, so a fingerprint describes which
triplets a text prefers, whatever its length; the length has a code of its
own.  Two fingerprints differ by the steps between their codes, up to a fixed
bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
LENGTH_WEIGHT = 4  # steps for each doubling of the length
MOST_LENGTH_STEPS = 32


def digest(text: bytes) -> np.ndarray:
    """Quartile codes (0 to 3) of the buckets, then the length's code: eight
    steps for each doubling."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    # a triplet is a byte and two of the three after it
    mixed = [(data[:-3] * np.uint32(0x9E3779B1) ^ data[a:len(data) - 3 + a] * np.uint32(0x85EBCA77)
              ^ data[b:len(data) - 3 + b] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(24)
             for a, b in ((1, 2), (1, 3), (2, 3))] if len(data) > 3 else []
    counts = sum((np.bincount(m, minlength=BUCKETS) for m in mixed), np.zeros(BUCKETS, np.int64))
    bounds = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > bounds).sum(1)
    return np.append(codes, min(255, round(8 * np.log2(len(data) + 1)))).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, 0 at the greatest difference."""
    steps = np.abs(a.astype(int) - b)
    length = min(MOST_LENGTH_STEPS, LENGTH_WEIGHT * int(steps[-1]) // 8)
    return 1 - (steps[:-1].sum() + length) / (3 * BUCKETS + MOST_LENGTH_STEPS)


def as_text(codes: np.ndarray) -> str:
    """Hexadecimal digits: the length's code, then two bits a bucket."""
    pairs = codes[:-1].reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return bytes([int(codes[-1]), *pairs.tolist()]).hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every text; NULL counts as empty."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [as_text(digest((t.as_py() or "").encode())) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, fingerprint string")


def _number_below(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are less than ``value``: first counted in
    steps of a block, then within the block.  None are less than NULL."""
    block = max(1, round(len(cuts) ** 0.5))

    def below(part: Column) -> Column:
        return F.size(F.filter(part, lambda cut: cut < value))

    every = F.lit(cuts).cast("array<long>")
    blocks = below(F.lit(cuts[block - 1::block]).cast("array<long>"))
    return blocks * block + below(F.slice(every, blocks * block + 1, F.lit(block)))


def beside_next(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id, text and last of every document, in runs: rows of one partition
    sorted by run and place, each followed by the document with the next
    doc_id.  A run ends with a copy of the document that opens the next run
    (the last run: the first), marked by ``last``.  Documents without a doc_id
    come first, and those with the same are in the order of their texts.

    Runs are ranges of doc_id of about equal size, ``parts`` of them at most.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = texts.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [1.0], 10_000)).first()[0]
    cuts = sorted(set(cuts or [])) if parts > 1 else []
    texts = texts.withColumn("run", _number_below(F.col("doc_id"), cuts) if cuts else F.lit(0))
    # one row per run, so a single task may order them
    opens = texts.groupBy("run").agg(F.min("doc_id").alias("first"))
    before = F.coalesce(F.lag("run").over(Window.orderBy("run")), F.max("run").over(Window.partitionBy()))
    opens = F.broadcast(opens.select("first", before.alias("before")))
    copies = texts.join(opens, F.col("doc_id").eqNullSafe(F.col("first"))).select(
        "doc_id", "text", F.col("before").alias("run"), F.lit(True).alias("last"))
    return (texts.withColumn("last", F.lit(False)).unionByName(copies)
            .repartition("run").sortWithinPartitions("run", "last", "doc_id", "text"))


def compared_with_edit(docs: DataFrame, parts: int) -> DataFrame:
    """How fingerprints react to an edit and to another text.

    The edit replaces the last quarter of a text (whole code points, rounded
    down) by as much of the start of the next document's.  Returns doc_id,
    n_chars, edited (the edited text's UTF-8), fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    schema = ("doc_id long, n_chars long, edited binary, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for batch in batches:
            for doc_id, text, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes = digest(text.encode())
                if held:
                    one, own, mine = held
                    cut = len(own) // 4
                    edited = (own[:len(own) - cut] + text[:cut]).encode()
                    other = digest(edited)
                    yield (one, len(own), edited, as_text(mine), as_text(other), likeness(mine, other), likeness(mine, codes))
                held = None if last else (doc_id, text, codes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = [field.split()[0] for field in schema.split(", ")]
        found = rows(batches)
        while part := list(islice(found, 500)):
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*part, strict=True), types, strict=True)], names=names)

    return beside_next(docs, parts).select("doc_id", "text", "last").mapInArrow(compare, schema)
