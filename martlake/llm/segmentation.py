"""Sampled segmentations of text into SentencePiece pieces, and back.

Every word has a lattice of pieces that spell it.  Forward filtering sums the
weight of all ways to reach each position; backward sampling then draws one
way, from the end to the start, in proportion to its weight.  The draws come
from a hash of the row's key, so a row gets the same pieces in every run.
Characters without a piece are spelt in bytes, so decoding restores any text.

Forward filtering goes over the distinct words of many texts at once: all first
characters, then all second ones, and so on.  Every occurrence of a word then
draws its own way through the one lattice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martlake.llm.words import mix, range_hashes, slices

SPACE = "▁"  # how pieces write a space
NO_CHARACTER = 0x110000  # stands for a written SPACE, which no piece may hold
SMALLEST = 1e-150


def _spread(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _step(hashes: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Hashes of runs of characters, each one (spread) character longer."""
    return (hashes ^ spread) * np.uint64(0x9E3779B97F4A7C15)


class Lattices:
    """The pieces of a model with their weights, and the start of every piece.

    ``prefixes`` has, for each length, the sorted hashes of all starts of that
    length, and the numbers of those that are pieces themselves (or -1).
    """

    def __init__(self, path: str, sharpness: float):
        model = SentencePieceProcessor(model_file=path)
        self.bytes = [b""] * len(model)
        self.pieces, self.spelt = {}, np.zeros(256, np.int64)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.spelt[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or SPACE in piece[1:]):
                # merge order stands for frequency: weights follow Zipf's law
                self.pieces[piece] = i, (10.0 - model.get_score(i)) ** -sharpness
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.pieces))
        self.rare = (10.0 + len(model)) ** -sharpness / 100
        self.weights = np.zeros(len(model) + 1, np.float32)  # the last one, 0, is that of no piece
        for i, weight in self.pieces.values():
            self.weights[i] = weight
        self.prefixes = []
        for size in range(1, self.longest + 1):
            starts = dict.fromkeys((p[:size] for p in self.pieces if len(p) >= size), -1)
            starts |= {p: i for p, (i, _) in self.pieces.items() if len(p) == size}
            codes = np.frombuffer("".join(starts).encode("utf-32-le"), "<u4").reshape(-1, size)
            hashes = np.zeros(len(codes), np.uint64)
            for column in codes.T:
                hashes = _step(hashes, _spread(column))
            order = np.argsort(hashes)
            self.prefixes.append((hashes[order], np.array(list(starts.values()))[order]))
            if size == 1:  # single characters are looked up by code: -2 starts no piece
                self.single = np.full(NO_CHARACTER + 1, -2, np.int32)
                self.single[codes[:, 0]] = list(starts.values())

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Piece that ends with each character, for every length (columns), or -1.
        ``left`` counts the characters from each to its word's end."""
        found = np.full((len(codes), self.longest), -1, np.int32)
        spread, alone = _spread(codes), self.single[codes]
        found[:, 0] = np.maximum(alone, -1)
        start = np.flatnonzero(alone > -2)
        hashes = _step(np.uint64(0), spread[start])
        for size, (known, pieces) in enumerate(self.prefixes[1:], 2):
            longer = left[start] >= size
            start = start[longer]
            hashes = _step(hashes[longer], spread[start + size - 1])
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[at] == hashes
            start, hashes = start[same], hashes[same]
            found[start + size - 1, size - 1] = pieces[at[same]]
        return found

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of every text, drawn by its key."""
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths)
        written = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
        if not len(written):
            return [np.zeros(0, np.int64) for _ in texts]
        codes = np.where(written == ord(" "), ord(SPACE), np.where(written == ord(SPACE), NO_CHARACTER, written))
        opens = written == ord(" ")  # a space opens a word, and so does a text
        opens[(ends - lengths)[lengths > 0]] = True
        first = np.flatnonzero(opens)
        sizes = np.diff(np.append(first, len(codes)))
        _, example, word = np.unique(range_hashes(_spread(codes), first, first + sizes), return_index=True, return_inverse=True)
        spans = sizes[example]
        begin = np.cumsum(spans) - spans  # where each distinct word's lattice starts
        place = np.arange(spans.sum()) - np.repeat(begin, spans)
        pieces = self._edges(codes[np.repeat(first[example], spans) + place], np.repeat(spans, spans) - place)
        chances = self.weights[pieces]
        chances[pieces[:, 0] < 0, 0] = self.rare
        self._filter(chances, place)
        drawn = np.full(len(codes), -1, np.int64)
        self._draw(drawn, chances, pieces, first, begin[word], sizes, mix(
            np.repeat(mix(keys.astype(np.int64).view(np.uint64)), lengths)[first]
            + (first - np.repeat(ends - lengths, lengths)[first]).astype(np.uint64)))
        return self._spelt_out(drawn, written, ends)

    def _filter(self, chances: np.ndarray, place: np.ndarray) -> None:
        """Turn the weights of the pieces that end with each character into
        running sums of their chances, by all ways to reach their starts."""
        order = np.argsort(place, kind="stable")
        cuts = np.cumsum(np.bincount(place))
        reach = np.ones(len(place) + 1)  # weight of all ways to the start of each character
        after = np.zeros(len(place))  # and to its end
        back = np.arange(self.longest)
        for at, (begin, end) in enumerate(zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)):
            here, sizes = order[begin:end], min(at + 1, self.longest)
            if at:
                reach[here] = after[here - 1]
            sums = np.cumsum(chances[here, :sizes] * reach[here[:, None] - back[:sizes]], axis=1)
            after[here] = sums[:, -1]
            chances[here, :sizes] = sums / sums[:, -1:]
            low = here[sums[:, -1] < SMALLEST]
            if len(low):  # only ratios matter
                after[low] /= SMALLEST
                reach[low[:, None] - back[:sizes]] /= SMALLEST

    def _draw(self, drawn: np.ndarray, chances: np.ndarray, pieces: np.ndarray, first: np.ndarray, begin: np.ndarray,
              sizes: np.ndarray, seeds: np.ndarray) -> None:
        """One piece after the other of every word, from its end: ``drawn`` gets
        the piece that ends with each character, or -2 for one spelt in bytes.
        A word is at ``first`` in the texts, and its lattice at ``begin``."""
        last, shift, left, step = begin + sizes - 1, first - begin, sizes.copy(), 0
        while len(last):
            chance = (mix(seeds + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
            size = np.argmax(chances[last] > chance[:, None], axis=1)
            found = pieces[last, size]
            drawn[last + shift] = np.where(found < 0, -2, found)
            left = left - size - 1
            last = last - size - 1
            more = left > 0
            last, shift, left, seeds, step = last[more], shift[more], left[more], seeds[more], step + 1

    def _spelt_out(self, drawn: np.ndarray, written: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """The drawn pieces of every text, with bytes for characters that have none."""
        chosen = np.flatnonzero(drawn != -1)
        ids, codes = drawn[chosen], written[chosen]
        count = np.where(ids == -2, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        spelt = np.repeat(ids == -2, count)
        ids = np.repeat(ids, count)
        text = codes[drawn[chosen] == -2].astype("<u4").tobytes().decode("utf-32-le")
        ids[spelt] = self.spelt[np.frombuffer(text.encode(), np.uint8)]
        upto = np.append(0, np.cumsum(count))[np.searchsorted(chosen, ends)]
        return np.split(ids, upto[:-1])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()


@cache
def lattices(path: str, sharpness: float) -> Lattices:
    return Lattices(path, sharpness)


def _bounded(texts: list[str], most: int) -> Iterator[slice]:
    """Neighbouring texts of at most ``most`` characters together, or one."""
    begin, size = 0, 0
    for end, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(begin, end)
            begin, size = end, 0
        size += len(text)
    yield slice(begin, len(texts))


def sampled_pieces(docs: DataFrame, model: str, sharpness: float = 1.5) -> DataFrame:
    """doc_id, pieces (ids) and restored of every text.

    ``restored`` tells whether the decoded pieces equal the text.  A higher
    ``sharpness`` prefers frequent pieces more.  NULL and empty texts have no
    pieces.  ``model`` is a path that every executor can open.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lattices(model, sharpness)
        for batch in slices(rows, 200):
            texts, keys = [t or "" for t in batch.column(1).to_pylist()], batch.column(0).to_numpy(zero_copy_only=False)
            found = [ids for part in _bounded(texts, 500_000) for ids in words.sample(texts[part], keys[part])]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32())),
                                   pa.array([words.decode(p) == t for p, t in zip(found, texts, strict=True)])],
                                  names=["doc_id", "pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, pieces array<int>, restored boolean")
