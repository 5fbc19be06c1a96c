"""Document quality from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of its neighbours' vectors.  A document is the mean of its
words' descriptions, with a few measures of its make-up.  A network with one
hidden layer turns that into a score, and a temperature, fitted on labelled
rows that the network hasn't seen, makes the score a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import mix, slices

# letters, digits and runs of other signs, in UTF-8
UNITS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+").findall
SHAPES = (b"<lower>", b"<title>", b"<upper>", b"<digits>", b"<signs>", b"<again>")
SIZE, ONES, REACH = 96, 6, 2


def _shape(unit: bytes) -> bytes:
    """What stands for a word that the vocabulary lacks."""
    if unit[:1].isdigit():
        return b"<digits>"
    if not (unit[0] >= 0x80 or unit[:1].isalpha()):
        return b"<signs>"
    text = unit.decode(errors="replace")
    return b"<upper>" if len(text) > 1 and text.isupper() else b"<title>" if text[0].isupper() else b"<lower>"


class Lookup(dict):
    """Row of a word's vector and number of its shape, as row * 8 + shape.
    Keeps what it has worked out for a bounded number of words."""

    def __init__(self, rows: dict[bytes, int]):
        super().__init__()
        self.rows = rows

    def __missing__(self, unit: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        shape = _shape(unit)
        code = self[unit] = (self.rows.get(unit) or self.rows[shape]) * 8 + SHAPES.index(shape)
        return code

    def __reduce__(self):
        return Lookup, (self.rows,)


@dataclass
class QualityModel:
    codes: Lookup
    vectors: np.ndarray
    layers: list[np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> np.ndarray:
        units = UNITS((text or "").encode())
        if not units:
            return np.zeros(self.vectors.shape[1] + 3 + len(SHAPES))
        counts = Counter(units)
        codes = np.fromiter(map(self.codes.__getitem__, counts), np.int64, len(counts))
        weight = np.fromiter(counts.values(), np.float32, len(counts)) / len(units)
        shapes = np.bincount(codes & 7, weight, len(SHAPES))
        shapes[-1] = sum(map(bytes.__eq__, units, units[1:])) / len(units)
        return np.concatenate([weight @ self.vectors[codes >> 3], shapes,
                               [np.log1p(len(units)), len(counts) / len(units), weight.max()]])

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([self.features(t) for t in texts]).reshape(len(texts), len(self.centre))
        return 1 / (1 + np.exp(-np.clip(self.logits(found) / self.temperature, -30, 30)))


def word_vectors(texts: list[str], words: int) -> tuple[dict[bytes, int], np.ndarray]:
    """Vectors of the ``words`` most frequent words and of the shapes that
    stand for all others.  Row 0 is unused."""
    units = [UNITS(t.encode()) for t in texts]
    counts = Counter(u for text in units for u in text)
    kept = sorted(counts, key=lambda u: (-counts[u], u))[:words]
    rows = {u: i for i, u in enumerate([*SHAPES, *(u for u in kept if counts[u] > 1)], 1)}
    # all texts in a row, with gaps that no word reaches across
    lookup = Lookup(rows)
    gap = np.zeros(REACH, np.int64)
    at = np.concatenate([gap, *(x for text in units for x in (
        np.fromiter(map(lookup.__getitem__, text), np.int64, len(text)) >> 3, gap))])
    around = np.zeros((len(rows) + 1) * SIZE)
    for one in range(ONES):
        mark = mix(at.astype(np.uint64) * np.uint64(ONES) + np.uint64(one))
        place = (mark % np.uint64(SIZE)).astype(np.int64)
        sign = np.where(at > 0, 1 - 2 * (mark >> np.uint64(63)).astype(float), 0)
        for step in range(1, REACH + 1):
            around += np.bincount(at[step:] * SIZE + place[:-step], sign[:-step], len(around))
            around += np.bincount(at[:-step] * SIZE + place[step:], sign[step:], len(around))
    around = around.reshape(-1, SIZE)
    norm = np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-9)
    return rows, (around / norm).astype(np.float32)


def _descend(x: np.ndarray, y: np.ndarray, hidden: int, steps: int, seed: int) -> list[np.ndarray]:
    """Adam on the cross-entropy of all rows at once, with weight decay."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    means, squares = [np.zeros_like(v) for v in layers], [np.zeros_like(v) for v in layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        inner = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (1 - inner**2)
        slopes = [x.T @ back + 1e-3 * w1, back.sum(0), inner.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.01 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit(texts: list[str | None], labels: list[int], words: int = 20_000, hidden: int = 24,
        steps: int = 300, seed: int = 7) -> QualityModel:
    """Train on labelled texts; every fifth row is kept for the temperature.
    Without texts of both labels, all texts score alike."""
    texts = [t or "" for t in texts]
    rows, vectors = word_vectors(texts, words)
    model = QualityModel(Lookup(rows), vectors, [], np.zeros(0), np.zeros(0))
    if len(set(labels)) < 2:
        size, good = len(model.features("")), (sum(labels) + 1) / (len(labels) + 2)
        model.centre, model.spread = np.zeros(size), np.ones(size)
        model.layers = [np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.log([good / (1 - good)])]
        return model
    x, y = np.array([model.features(t) for t in texts]), np.array(labels, float)
    held = np.arange(len(y)) % 5 == 4
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-3
    model.layers = _descend((x[~held] - model.centre) / model.spread, y[~held], hidden, steps, seed)
    if held.any():
        logits = model.logits(x[held])
        loss = {t: np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean()
                for t in np.geomspace(0.25, 8, 41).tolist()}
        model.temperature = min(loss, key=loss.get)
    return model


def trained(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_chars: int = 50_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars``
    characters, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1).  These two bounds hold for
    training alone; any document can be scored.
    """
    chosen = (labels.filter("quality IN (0, 1)").select(F.col("doc_id").cast("long"), "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select(F.col("doc_id").cast("long"), "text").filter(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    return fit(rows["text"].tolist(), rows["quality"].tolist())


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the probability of label 1, of every document.  NULL
    counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            scores = shared.value.scores(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, score double")


def accepted(docs: DataFrame, model: QualityModel, bar: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores ``bar`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text").to_pylist()) >= bar))

    return docs.mapInArrow(batches, docs.schema)
