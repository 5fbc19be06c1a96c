"""Hashes of words and of runs of words, computed on whole texts with numpy.

A word is a run of characters other than space and the ASCII controls tab to
carriage return, which is what ``bytes.split()`` gives on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def slices(rows: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task works on at once."""
    for batch in rows:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (SplitMix64's finaliser)."""
    x = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_STEP))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the step and of its inverse, grown to the longest text seen."""

    up = down = np.ones(1, _U)

    @classmethod
    def at_least(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 14)
            factors = np.full(size, _STEP, _U)
            inverse = np.full(size, pow(_STEP, -1, 1 << 64), _U)
            factors[0] = inverse[0] = 1
            cls.up, cls.down = np.cumprod(factors), np.cumprod(inverse)
        return cls.up, cls.down


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range of ``values``, equal for equal ranges."""
    up, down = _Powers.at_least(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``text`` start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, np.uint8)]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order."""
    starts, ends = word_bounds(text)
    return range_hashes(_BYTE[np.frombuffer(text, np.uint8)], starts, ends)


def window_hashes(words: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words.  Different
    salts give independent hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, _U)
    starts = np.arange(count)
    return range_hashes(mix(words + _U(salt)) if salt else words, starts, starts + width)
