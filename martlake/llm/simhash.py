"""Near-duplicate documents by SimHash, found around covering-code anchors.

A fingerprint's 64 bits are seen as one free bit and a word of the 63-bit
Hamming code's space.  Every such word has a code word, its anchor, within
one bit: the covering radius.  Two fingerprints within ``max_bits`` have a
word half-way between them, so the anchor of that word lies within the
radius plus half of ``max_bits`` of both.  Each fingerprint is therefore sent
to all anchors within that reach and compared there only.  With a threshold
of two bits these are 32 anchors, and an anchor can never gather more than
4034 different fingerprints, however many documents look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martlake.llm.storage import unused_name, written
from martlake.operators.graphs import connected_components
from martlake.operators.joins import bounded_broadcast

HASH_SEED = 42
CODE_BITS = 6  # parity checks of the 63-bit Hamming code


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, with A-Z in lower case.

    A bit is set if more than half of the shingle hashes have it.  Texts
    shorter than a shingle count as one shingle; no word at all gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_hash and the 64-bit fingerprint (as a signed long) of every
    text.  text_hash tells texts with one doc_id apart."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(2)),
                                np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                  names=["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text").mapInArrow(
        batches, "doc_id long, text_hash int, fingerprint long")


def _bit(position: F.Column) -> F.Column:
    """A long with one bit set; position 0 stands for no change."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
    return F.when(position == 0, F.lit(0).cast("long")).otherwise(one)


def to_anchors(distinct: DataFrame) -> DataFrame:
    """Every fingerprint with each anchor within two bits of it (columns
    fingerprint, anchor): the covering radius plus half of a two-bit threshold.

    Position 0 is the free bit, which anchors leave out.  The parity checks
    give the position ``error`` that leads a word to its own anchor; flipping
    any pair of positions j and ``error`` xor j leads to the others.
    """
    word = F.col("fingerprint").bitwiseAND(F.lit(-2).cast("long"))
    error = F.lit(0)
    for check in range(CODE_BITS):
        mask = sum(1 << p for p in range(64) if p >> check & 1)
        mask -= (mask >> 63) << 64  # as a signed long
        odd = F.bit_count(word.bitwiseAND(F.lit(mask).cast("long"))) % 2
        error = error + odd * (1 << check)

    def other(position: F.Column) -> F.Column:
        return position.bitwiseXOR(F.col("error"))

    pairs = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda j: j < other(j))
    near = F.transform(pairs, lambda j: F.col("word").bitwiseXOR(_bit(j)).bitwiseXOR(_bit(other(j))))
    return (distinct.select("fingerprint", word.alias("word"), error.cast("int").alias("error"))
            .select("fingerprint", F.explode(F.when(F.col("error") == 0, F.array("word"))
                                             .otherwise(near)).alias("anchor")))


def _forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members connected by steps of ``max_bits``: one
    fewer than there are members in each group, not all pairs."""
    links, rest = [], members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            # of signed numbers, bitwise_count takes the absolute value
            close = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
            links += [(int(one), int(x)) for x in rest[close]]
            reached += list(rest[close])
            rest = rest[~close]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links a, b between different fingerprints that connect all those within
    ``max_bits`` of each other, directly or over further links.

    ``distinct`` has one row per different ``fingerprint``.
    """
    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            links = [link for group in batch.column(0)
                     for link in _forest(np.array(group.values, np.int64), max_bits)]
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                  names=["a", "b"])

    if not 0 <= max_bits <= 2:
        raise ValueError("the anchors reach thresholds of 0, 1 and 2 bits")
    return (to_anchors(distinct).groupBy("anchor").agg(F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1).select("members")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id and text_hash of every
    document.

    Documents belong together if a chain of fingerprints, each within
    ``max_bits`` of the next, connects them; component_id is the smallest
    doc_id of the group.  NULL and empty texts have fingerprint zero and are
    linked like any other.  Equal fingerprints are compared once.  Documents
    without a doc_id link others; a group of such documents alone has no
    component_id.
    """
    prints = written(fingerprints(docs, shingle_words), "simhash")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-first")
    links = fingerprint_links(first.select("fingerprint"), max_bits)
    groups = written(connected_components(links.withColumnsRenamed({"a": "src", "b": "dst"}))
                     .withColumnRenamed("node", "fingerprint").join(first, "fingerprint"), "simhash-groups")
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(first.join(groups.join(names, "component").select("fingerprint", "component_id"), "fingerprint", "left")
                    .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")),
                    "simhash-names")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of each near-duplicate group.

    Rows without a doc_id stay, and so do repeated rows of a document that stays.
    """
    mark = unused_name(docs, "text_hash")
    more = written(near_duplicate_groups(docs, shingle_words, max_bits).filter("doc_id <> component_id")
                   .select("doc_id", F.col("text_hash").alias(mark)), "simhash-copies")
    return (docs.withColumn(mark, F.hash("text")).join(bounded_broadcast(more), ["doc_id", mark], "left_anti")
            .select(docs.columns))
