"""A sparse document-term matrix in shards, with one number for each word.

Shards are built side by side: a task counts the words of its documents and
numbers them as they come.  Then the words of all shards meet in buckets by
checksum, where each gets the number that it has everywhere, and the shards'
own numbers are replaced by these.  So only a shard's different words are
shuffled, not those of every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import written
from martlake.llm.words import slices


SHARDS_PER_FILE = 2  # a task holds a file's shards at once


class Vocabulary(dict):
    """Numbers words in the order in which they are looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _counted(docs: DataFrame, keep: list[str], shard_terms: int, buckets: int) -> DataFrame:
    """One row per shard: its documents' ``keep`` columns (rows), the matrix in
    compressed sparse rows (starts, terms, counts: bytes of 32-bit numbers), and
    the words in the order of the numbers in terms, one text for each bucket."""
    kept = docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    schema = (f"shard long, rows array<{kept.schema['row'].dataType.simpleString()}>, starts binary, terms binary, "
              "counts binary, words array<binary>")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held, terms, counts, starts, words = [], [], [], [0], Vocabulary()

        def one() -> pa.RecordBatch:
            documents = pa.concat_arrays(held)
            bucket = np.fromiter((crc32(word) % buckets for word in words), np.int32, len(words))
            order = np.argsort(bucket, kind="stable")
            number = np.empty(len(words), np.int32)
            number[order] = np.arange(len(words))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            ordered = np.array(list(words), object)[order].tolist()
            dealt = pa.array([b" ".join(ordered[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
            return pa.record_batch(
                [pa.array([shard]), pa.ListArray.from_arrays([0, len(documents)], documents),
                 *(pa.array([x.astype(np.int32).tobytes()], pa.binary())
                   for x in (np.array(starts), number[np.concatenate(terms)], np.concatenate(counts))),
                 pa.ListArray.from_arrays([0, buckets], dealt)],
                names=["shard", "rows", "starts", "terms", "counts", "words"])

        for batch in slices(rows, 100):
            held.append(batch.column(0))
            for text in batch.column(1):
                found = Counter(text.as_py().encode().split())
                terms.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
                starts.append(starts[-1] + len(found))
            if starts[-1] >= shard_terms:
                yield one()
                shard += 1
                held, terms, counts, starts, words = [], [], [], [0], Vocabulary()
        if held:
            yield one()

    return kept.mapInArrow(batches, schema)


def _numbered(shards: DataFrame, buckets: int) -> DataFrame:
    """For every shard and bucket, the numbers that its words have in all
    shards: those of the bucket (numbers), counted from ``first``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = Vocabulary(), TaskContext.get().partitionId() << 40
        for batch in rows:
            numbers = [np.array([words[word] for word in part.as_py().split()], np.int32).tobytes() for part in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.full(len(numbers), first)),
                                   pa.array(numbers, pa.binary())], names=["shard", "bucket", "first", "numbers"])

    # sorted, so that a repeated task gives the same numbers
    return (shards.select("shard", F.posexplode("words").alias("bucket", "words")).filter(F.octet_length("words") > 0)
            .repartition(buckets, "bucket").sortWithinPartitions("bucket", "shard")
            .mapInArrow(batches, "shard long, bucket int, first long, numbers binary"))


def term_matrix(docs: DataFrame, keep: list[str], shard_terms: int = 1_000_000) -> DataFrame:
    """The documents' words as shards of a sparse matrix.

    Each row is a shard: ``rows`` holds the ``keep`` columns of its documents,
    ``starts``, ``terms`` and ``counts`` are the matrix in compressed sparse
    rows.  A word, in any shard, has one column number in ``terms``; numbers
    have gaps.  Words are runs of characters other than space and tab to
    carriage return; NULL and empty texts have empty rows.  A shard is closed
    when it has ``shard_terms`` entries.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = written(_counted(docs, keep, shard_terms, buckets), "term-shards", SHARDS_PER_FILE)
    parts = _numbered(shards, buckets).groupBy("shard").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "first", "numbers"))).alias("parts"))
    schema = f"rows {shards.schema['rows'].dataType.simpleString()}, starts array<int>, terms array<long>, counts array<int>"

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, 1):
            starts, terms, counts = (np.frombuffer(batch.column(name)[0].as_py(), np.int32) for name in ("starts", "terms", "counts"))
            parts = batch.column("parts")[0].values
            number = np.zeros(0, np.int64)  # a shard of empty texts has no words
            if parts is not None:
                number = np.concatenate([np.frombuffer(part["numbers"].as_py(), np.int32).astype(np.int64) + part["first"].as_py() for part in parts])
            yield pa.record_batch([batch.column("rows"), *(pa.ListArray.from_arrays([0, len(x)], pa.array(x))
                                                           for x in (starts, number[terms], counts))],
                                  names=["rows", "starts", "terms", "counts"])

    return (shards.select("shard", "rows", "starts", "terms", "counts").join(parts, "shard", "left")
            .mapInArrow(batches, schema))


def row_measures(matrix: DataFrame) -> DataFrame:
    """The kept columns of every document with n_words (the sum of its row)
    and n_distinct (how many entries are not zero)."""
    kept = matrix.schema["rows"].dataType.elementType

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, 1):
            starts, counts = (batch.column(name)[0].values.to_numpy() for name in ("starts", "counts"))
            sums = np.append(0, np.cumsum(counts, dtype=np.int64))[starts]
            yield pa.record_batch([*batch.column("rows")[0].values.flatten(), pa.array(np.diff(sums)),
                                   pa.array(np.diff(starts).astype(np.int64))], names=[*kept.names, "n_words", "n_distinct"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return matrix.select("rows", "starts", "counts").mapInArrow(batches, f"{fields}, n_words long, n_distinct long")
