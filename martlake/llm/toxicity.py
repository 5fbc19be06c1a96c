"""Severity of toxic language by cumulative-link ordinal regression.

A document's features are the telling words and beginnings of words it has,
which also catch the endings that a language adds.  One weight per feature
gives a position on a scale, and ordered thresholds cut the scale into
grades, so all grades share the weights.  The result is the expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import slices

WORDS = re.compile(r"[^\W\d_]+").findall
GRADES = 4  # none, mild, marked, severe


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def parts(word: str) -> list[str]:
    """A word and its beginnings of 4 to 7 letters."""
    return [word, *(word[:n] + "*" for n in range(4, 8) if len(word) > n)]


class Known(dict):
    """The model's features in every word seen, for a bounded number of words."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> list[str]:
        if len(self) >= 300_000:
            self.clear()
        self[word] = found = [part for part in parts(word) if part in self.weights]
        return found

    def __reduce__(self):
        return Known, (self.weights,)


@dataclass
class SeverityModel:
    known: Known
    thresholds: np.ndarray

    def position(self, text: str | None) -> float:
        counts = Counter(chain.from_iterable(map(self.known.__getitem__, WORDS((text or "").lower()))))
        return sum(self.known.weights[part] * np.log1p(n) for part, n in counts.items())

    def above(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text's grade is at least 1, 2 and so on."""
        return _sigmoid(np.array([self.position(t) for t in texts]).reshape(-1, 1) - self.thresholds)


def telling_words(words: list[Counter], toxic: np.ndarray, least: int = 4, ratio: float = 6.0) -> list[str]:
    """Words and beginnings in at least ``least`` toxic texts whose share of toxic texts is
    ``ratio`` times their share of the others."""
    bad = Counter(w for found, t in zip(words, toxic, strict=True) if t for w in found)
    good = Counter(w for found, t in zip(words, toxic, strict=True) if not t for w in found)
    n_bad, n_good = max(1, toxic.sum()), max(1, (~toxic).sum())
    return sorted(w for w, n in bad.items() if n >= least and n / n_bad > ratio * (good[w] + 1) / n_good)


def fit(texts: list[str | None], toxic: list[int], steps: int = 600, penalty: float = 2e-4) -> SeverityModel:
    """Train from texts marked toxic or not.

    The marks have no severity, so toxic texts are graded by how often they
    use telling words: the lowest third is mild, the highest severe.
    """
    marks = np.array(toxic, bool)
    words = [Counter(part for w in WORDS((t or "").lower()) for part in parts(w)) for t in texts]
    column = {w: i for i, w in enumerate(telling_words(words, marks))}
    rows = [[(column[w], n) for w, n in found.items() if w in column] for found in words]
    used = np.array([sum(n for _, n in row) for row in rows])
    grades = np.zeros(len(texts), int)
    if marks.any():
        grades[marks] = 1 + np.searchsorted(np.quantile(used[marks], [1 / 3, 2 / 3]), used[marks], side="left")
    at = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    col = np.array([c for row in rows for c, _ in row], int)
    value = np.log1p(np.array([n for row in rows for _, n in row], float))
    weights, start, gaps = np.zeros(len(column)), 1.0, np.zeros(GRADES - 2)
    reached = grades[:, None] >= np.arange(1, GRADES)
    memory = [np.zeros(len(column)), 0.0, np.zeros(GRADES - 2)]
    for _ in range(steps):
        # thresholds rise by positive gaps, which keeps them in order
        cuts = start + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        position = np.bincount(at, weights[col] * value, len(rows))
        p = _sigmoid(position[:, None] - cuts)
        # likelihood of a grade: P(>= grade) - P(>= grade + 1)
        upper = np.take_along_axis(np.c_[np.ones(len(p)), p], grades[:, None], 1)[:, 0]
        lower = np.take_along_axis(np.c_[p, np.zeros(len(p))], grades[:, None], 1)[:, 0]
        share = np.maximum(upper - lower, 1e-9)[:, None]
        steep = p * (1 - p)
        is_upper = grades[:, None] == np.arange(1, GRADES)
        is_lower = grades[:, None] == np.arange(GRADES - 1)
        pull = steep * (is_upper * 1.0 - is_lower * 1.0) / share / len(p)
        slopes = [penalty * weights - np.bincount(col, pull.sum(1)[at] * value, len(column)), pull.sum(),
                  np.cumsum(pull.sum(0)[::-1])[::-1][1:] * np.exp(gaps)]
        for i, slope in enumerate(slopes):
            memory[i] = memory[i] + slope**2
        weights = weights - 0.3 * slopes[0] / (np.sqrt(memory[0]) + 1e-9)
        start -= 0.3 * slopes[1] / (np.sqrt(memory[1]) + 1e-9)
        gaps = gaps - 0.3 * slopes[2] / (np.sqrt(memory[2]) + 1e-9)
    return SeverityModel(Known({w: float(weights[i]) for w, i in column.items()}),
                         start + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def trained(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 50_000) -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars``
    characters, chosen by a hash of their id.  ``labels`` has doc_id and toxic
    (0 or 1).  Any document can be scored, whatever its length."""
    chosen = (labels.filter("toxic IN (0, 1)").select(F.col("doc_id").cast("long"), "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select(F.col("doc_id").cast("long"), "text").filter(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3) and toxic (more likely than
    not above grade 0) of every document.  NULL counts as an empty text."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            above = model.above(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)],
                                  names=["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, severity double, toxic boolean")
