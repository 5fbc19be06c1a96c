"""Removal of passages that an earlier document already has.

A window is a run of ``window`` consecutive words.  Words covered by a window
that also occurs in a document with a smaller doc_id are removed.

Hashing every window of every document would move the whole corpus.  Instead
shorter runs of words are hashed at the positions of a difference cover
modulo ``PERIOD`` only: whatever the shift between two copies of a window,
they share a run at covered positions of both.  Runs found in one document
only end the matter there.  Around the shared ones the full windows are
hashed and compared over the whole corpus, which settles how far each match
extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import unused_name, written
from martlake.llm.words import slices, window_hashes, word_bounds, word_hashes

PERIOD = 31
# every difference modulo PERIOD occurs between two of these positions
COVER = (1, 5, 11, 24, 25, 27)


def anchor_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the cover in a document and the hashes of the runs there.

    Runs have ``window - PERIOD + 1`` words, so that every window holds one
    run that starts at each remainder modulo PERIOD.  Documents shorter than a
    window have none.
    """
    if len(words) < window:
        words = words[:0]
    runs = window_hashes(words, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(runs)) % PERIOD])
    return at, runs[at].view(np.int64)


def _shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the runs that two documents or more have at covered positions."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            runs = [anchor_hashes(word_hashes(t.as_py()), window)[1] for t in batch.column(1)]
            owner = np.repeat(ids, [len(r) for r in runs])
            runs = np.concatenate([np.zeros(0, np.int64), *runs])
            order = np.lexsort((owner, runs))
            runs, owner = runs[order], owner[order]
            first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]][:len(runs)])
            last = np.r_[first[1:], len(runs)][:len(first)] - 1
            yield pa.record_batch([pa.array(x) for x in (runs[first], owner[first], owner[last])],
                                  names=["anchor", "low", "high"])

    return (texts.mapInArrow(batches, "anchor long, low long, high long").groupBy("anchor")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .filter("low < high").select("anchor"))


def _anchor_places(texts: DataFrame, window: int) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            found = [anchor_hashes(word_hashes(t.as_py()), window) for t in batch.column(2)]
            yield pa.record_batch(
                [*(pa.array(np.repeat(x, [len(at) for at, _ in found])) for x in (ids, marks)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *(at for at, _ in found)]).astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *(runs for _, runs in found)]))],
                names=["doc_id", "text_hash", "place", "anchor"])

    return texts.mapInArrow(batches, "doc_id long, text_hash int, place int, anchor long")


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mask of the positions in any range of ``width`` from ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + width, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def _windows_around(places: DataFrame, window: int) -> DataFrame:
    """Hashes of all windows that hold a shared run (128 bits, as two longs).

    ``place`` has the text's hash in its upper half, which tells texts with one
    doc_id apart, and the window's first word in the lower half.
    """
    reach = PERIOD - 1

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            found = []
            for doc_id, mark, text, at in zip(*batch.columns, strict=True):
                words = word_hashes(text.as_py())
                near = np.flatnonzero(_covered(at.values.to_numpy() - reach, reach + 1,
                                               max(0, len(words) - window + 1)))
                found.append((window_hashes(words, window)[near].view(np.int64),
                              window_hashes(words, window, salt=1)[near].view(np.int64),
                              np.full(len(near), doc_id.as_py()), near | mark.as_py() << 32))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                      names=["h1", "h2", "doc_id", "place"])

    return places.select("doc_id", "text_hash", "text", "places").mapInArrow(
        batches, "h1 long, h2 long, doc_id long, place long")


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, text_hash and the sorted word positions at which a window starts
    that a document with a smaller doc_id has too (column starts).  Documents
    without such a window or without a doc_id have no row."""
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    texts = (docs.filter("text IS NOT NULL AND doc_id IS NOT NULL")
             .select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), F.col("text").cast("binary")))
    shared = written(_shared_anchors(texts.select("doc_id", "text"), window), "shared-runs")
    places = (_anchor_places(texts, window).join(shared, "anchor")
              .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))
    windows = written(_windows_around(texts.join(places, ["doc_id", "text_hash"]), window), "windows")
    owners = written(windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                     .filter("owner < last").drop("last"), "window-owners")
    return written(windows.join(owners, ["h1", "h2"]).filter("owner < doc_id")
                   .groupBy("doc_id", F.expr("int(place >> 32)").alias("text_hash"))
                   .agg(F.sort_array(F.collect_set(F.expr("int(place & 4294967295)"))).alias("starts")),
                   "repeated-windows")


def cut_repeats(docs: DataFrame, window: int = 50, counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """Every document with what is left of its text.

    Returns the columns of ``docs`` and two ``counts``: words before the cut
    and words removed, in place of any columns with those names.  A text that
    loses words keeps the others, joined by one space; a text that loses none
    stays as it is.  NULL and empty texts have no words and stay as they are,
    and so do texts without a doc_id.
    """
    kept = docs.select([c for c in docs.columns if c.lower() not in counts])
    mark, places = unused_name(kept, "text_hash"), unused_name(kept, "starts")
    schema = kept.withColumns({count: F.lit(0).cast("long") for count in counts}).schema
    repeats = repeated_windows(docs, window).withColumnsRenamed({"text_hash": mark, "starts": places})

    def cut(data: bytes | None, starts: np.ndarray | None) -> tuple[bytes | None, int, int]:
        if starts is None:
            return data, len(word_bounds(data or b"")[0]), 0
        words = data.split()
        gone = _covered(starts, window, len(words))
        return b" ".join([words[i] for i in np.flatnonzero(~gone)]), len(words), int(gone.sum())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            out = [cut(text.as_py(), starts.values.to_numpy() if starts.is_valid else None) for text, starts in zip(
                batch.column("text").cast(pa.binary()), batch.column(places), strict=True)]
            text, before, removed = zip(*out, strict=True)
            new = {"text": pa.array(text, pa.binary()).cast(pa.string()),
                   counts[0]: pa.array(before, pa.int64()), counts[1]: pa.array(removed, pa.int64())}
            yield pa.record_batch([new[c] if c in new else batch.column(c) for c in schema.names],
                                  names=schema.names)

    return kept.withColumn(mark, F.hash("text")).join(repeats, ["doc_id", mark], "left").mapInArrow(batches, schema)
