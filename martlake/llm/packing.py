"""Packing of documents into token sequences beside similar documents.

Documents are first sorted by the tokens that tell them from others, the most
common of these first, so that related ones stand together wherever they came
from.  A token that very many documents share is split by their further ones.
The sorted documents are taken in shards of bounded size.  Each shard has a
BM25 index over its documents' tokens, weighted by how many documents of the
whole corpus have them.  A seed document opens a sequence, the index
returns the unused documents most like it, and these fill the rest of the
window, best first.  The last one is cut where the window ends; what is left
of it waits for another sequence.  So only a shard's last sequence has
padding, and related texts stand together.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import written
from martlake.llm.tokens import encoder
from martlake.llm.words import slices

END_OF_TEXT = 0
PARTITION_TOKENS = 6_000_000  # sorted by one task
K1, B = 1.2, 0.75  # BM25's usual weights of term frequency and text length
FIELDS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
          "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Corpus(NamedTuple):
    """Number of documents, their mean length, and how many have each token."""

    size: int
    mean_length: float
    have: np.ndarray

    def idf(self) -> np.ndarray:
        """BM25's weight of each token; 0 if it finds no neighbour."""
        return np.where(self.have < 2, 0, np.log1p((self.size - self.have + 0.5) / (self.have + 0.5)))


class LexicalIndex:
    """BM25 over the tokens of a shard's documents.

    A search asks for the ``query_terms`` tokens that mark the seed most.
    Without a ``corpus`` the documents are all there is.
    """

    def __init__(self, documents: list[np.ndarray], corpus: Corpus | None = None, query_terms: int = 24):
        found = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in found])
        docs = np.repeat(np.arange(len(documents)), sizes)
        terms = np.concatenate([terms for terms, _ in found]).astype(np.int64)
        counts = np.concatenate([counts for _, counts in found])
        lengths = np.array([len(ids) for ids in documents], float)
        have = np.bincount(terms)
        corpus = corpus or Corpus(len(documents), lengths.mean(), have)
        idf = np.where(have < 2, 0, corpus.idf()[:len(have)])  # no neighbour in this shard
        norm = K1 * (1 - B + B * lengths / corpus.mean_length)
        weights = idf[terms] * counts * (K1 + 1) / (counts + norm[docs])
        ends = np.cumsum(sizes)
        self.queries = []
        for start, end in zip(ends - sizes, ends, strict=True):
            best = np.argsort(-weights[start:end], kind="stable")[:query_terms]
            self.queries.append(terms[start:end][best][weights[start:end][best] > 0])
        order = np.argsort(terms, kind="stable")
        self.docs, self.weights = docs[order], weights[order]
        self.ends = np.cumsum(have)
        self.size = len(documents)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a token with the seed, best first."""
        parts = [slice(self.ends[t - 1] if t else 0, self.ends[t]) for t in self.queries[seed].tolist()]
        if not parts:
            return np.zeros(0, np.int64)
        scores = np.bincount(np.concatenate([self.docs[p] for p in parts]),
                             np.concatenate([self.weights[p] for p in parts]), self.size) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(documents: list[np.ndarray], window: int, corpus: Corpus | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (document, start, length).

    Whole windows of long documents become sequences of their own.
    """
    starts = [0] * len(documents)
    for doc, ids in enumerate(documents):
        while len(ids) - starts[doc] >= window:
            yield [(doc, starts[doc], window)]
            starts[doc] += window
    left = [len(ids) - start for ids, start in zip(documents, starts, strict=True)]
    unused = np.array(left) > 0
    if not unused.any():
        return
    index, pieces, room, next_seed = LexicalIndex(documents, corpus), [], window, 0

    def take(doc: int) -> None:
        nonlocal room
        length = min(left[doc], room)
        pieces.append((doc, starts[doc], length))
        starts[doc] += length
        left[doc] -= length
        room -= length
        unused[doc] = left[doc] > 0

    while True:
        while next_seed < len(documents) and not unused[next_seed]:
            next_seed += 1
        if next_seed == len(documents):
            break
        seed = next_seed
        take(seed)
        if room:
            for doc in index.neighbours(seed, unused).tolist():
                take(doc)
                if not room:
                    break
        if not room:
            yield pieces
            pieces, room = [], window
    if pieces:
        yield pieces


def _tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, the token ids of every text and their number.

    Each task adds a row in which only ``have`` is set: how many of its
    documents have each token.  So these are counted without another pass.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, end, have = encoder(tokenizer), END_OF_TEXT.to_bytes(4, "little"), np.zeros(0, np.int64)
        for batch in slices(rows):
            ids = [chunks.encode(text.as_py() or "") + end for text in batch.column(1)]
            more = np.bincount(np.concatenate([np.unique(np.frombuffer(x, "<u4")) for x in ids]), minlength=len(have))
            more[:len(have)] += have
            have = more
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.nulls(len(ids), pa.list_(pa.int64()))], names=names)
        chunks.clear()  # later tasks of this process need the memory
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                               pa.array([have], pa.list_(pa.int64()))], names=names)

    names = ["doc_id", "ids", "doc_tokens", "have"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, ids binary, doc_tokens long, have array<long>")


def _corpus(tokens: DataFrame) -> Corpus:
    """Counts over all documents; they grow with the vocabulary only."""
    counts = (tokens.filter("have IS NOT NULL").select(F.posexplode("have").alias("term", "have")).filter("have > 0")
              .groupBy("term").agg(F.sum("have").alias("have")).collect())
    size, mean = tokens.agg(F.count("doc_tokens"), F.avg("doc_tokens")).first()
    have = np.zeros(max((r.term for r in counts), default=0) + 1, np.int64)
    have[[r.term for r in counts]] = [r.have for r in counts]
    return Corpus(size, mean or 1.0, have)


def _by_content(tokens: DataFrame, corpus: Corpus, telling: int = 8) -> DataFrame:
    """``tokens`` sorted by each document's most ``telling`` tokens, common ones first."""
    idf, rank = corpus.idf(), np.empty(len(corpus.have), ">u4")
    rank[np.argsort(-corpus.have, kind="stable")] = np.arange(len(rank))

    def key(ids: np.ndarray) -> bytes:
        terms, counts = np.unique(ids, return_counts=True)
        norm = K1 * (1 - B + B * len(ids) / corpus.mean_length)
        weights = idf[terms] * counts / (counts + norm)
        best = np.argsort(-weights, kind="stable")[:telling]
        return np.sort(rank[terms[best][weights[best] > 0]]).tobytes()

    def keyed(rows: DataFrame, bounds: list[tuple[bytes, int]]) -> DataFrame:
        def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(rows):
                keys = [key(np.frombuffer(ids.as_py(), "<u4")) for ids in batch.column(1)]
                parts = [bisect(bounds, place) for place in zip(keys, batch.column(2).to_pylist(), strict=True)]
                yield pa.record_batch([*batch.columns, pa.array(keys, pa.binary()), pa.array(parts, pa.int32())],
                                      names=["doc_id", "ids", "row", "key", "part"])

        return rows.mapInArrow(batches, "doc_id long, ids binary, row long, key binary, part int")

    # row numbers spread documents with equal tokens over partitions
    rows = tokens.select("doc_id", "ids", F.monotonically_increasing_id().alias("row"))
    parts = 1 + int(corpus.size * corpus.mean_length / PARTITION_TOKENS)
    bounds = []
    if parts > 1:  # a few keys tell where to part all; Spark's own ranges would need every key twice
        some = sorted((bytes(r.key), r.row) for r in keyed(rows.sample(min(1.0, 100 * parts / corpus.size), seed=1), [])
                      .select("key", "row").collect())
        bounds = [some[len(some) * i // parts] for i in range(1, parts)] if some else []
    return (keyed(rows, bounds).repartitionById(parts, F.col("part"))
            .sortWithinPartitions("key", "row").select("doc_id", "ids"))


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, shard_documents: int = 4096,
         shard_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of documents with their places in sequences of ``window`` tokens.

    Every document's token ids, closed by ``END_OF_TEXT``, are cut into pieces
    so that each id lies in exactly one.  Returns doc_id, start (ids of the
    document before the piece), length, ids (little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset (place in the sequence).
    NULL and empty texts have the closing id only.  A shard is closed at
    ``shard_documents`` documents or ``shard_tokens`` ids, and ``tokenizer``
    is a path that every executor can open.
    """
    def shards(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        names, documents, size = [], [], 0
        for batch in slices(rows):
            for doc_id, ids in zip(*batch.columns, strict=True):
                names.append(doc_id.as_py())
                documents.append(np.frombuffer(ids.as_py(), "<u4"))
                size += len(documents[-1])
                if len(names) >= shard_documents or size >= shard_tokens:
                    yield names, documents
                    names, documents, size = [], [], 0
        if names:
            yield names, documents

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for names, documents in shards(rows):
            out = []
            for pieces in pack_shard(documents, window, corpus):
                offset = 0
                for doc, start, length in pieces:
                    ids = documents[doc]
                    out.append((names[doc], start, length, ids[start:start + length].tobytes(), len(ids),
                                sequence, offset))
                    offset += length
                sequence += 1
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), FIELDS.values(), strict=True)],
                                  names=list(FIELDS))

    tokens = written(_tokenized(docs, tokenizer), "tokens")
    corpus = _corpus(tokens)
    return _by_content(tokens.filter("have IS NULL"), corpus).mapInArrow(batches, SCHEMA)
