"""Fast byte-level BPE token ids from a tokenizer's JSON file."""

from __future__ import annotations

import json
import re
import struct
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# how byte-level BPE splits a text before merging
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
SPLIT = WORDS + r"|\s+(?!\S)|\s+"
# the same split where white space stands alone; without looking ahead it takes two thirds of the time
SPLIT_SINGLE = WORDS + r"|\s+"
# chunks whose characters every regular-expression engine classes alike
PLAIN = re.compile(r" ?[\n!-~À-ɏ]*").fullmatch
PLAIN_TEXT = re.compile(r"[ \n!-~À-ɏ]*").fullmatch
PLAIN_RUNS = ("  ", "\n\n", " \n", "\n ")
BEFORE_WORD = re.compile(r" (?=\S)")
CACHED_CHUNKS = 300_000


def _byte_ranks(vocabulary: dict[str, int], special: set[str]) -> dict[bytes, int]:
    """Token bytes by id.  The file writes printable bytes as themselves and
    the others as characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Encoder(dict):
    """Token ids of texts, as bytes of little-endian unsigned 32-bit numbers.

    A text of plain characters is encoded in one go.  For any other, byte-level
    BPE never joins what stands before a single space and what
    follows it, so a text's ids are those of its chunks between spaces, and
    most chunks have been seen before: this dictionary keeps their ids, for a
    bounded number of chunks.  Chunks that start or end in white space depend
    on their neighbours; their texts are cut only before words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self.ranks = _byte_ranks(model["model"]["vocab"], special)

    @cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    @cached_property
    def merges(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks=self.ranks)

    @cached_property
    def single_merges(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT_SINGLE, special_tokens={}, mergeable_ranks=self.ranks)

    def _plain(self, text: str) -> list[int]:
        merges = self.merges if any(map(text.__contains__, PLAIN_RUNS)) else self.single_merges
        return merges.encode_ordinary(text)

    def _ids(self, chunk: str) -> bytes:
        if PLAIN(chunk) and not self.special(chunk):
            ids = self._plain(chunk)
        else:
            ids = self.exact.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, chunk: str) -> bytes | None:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        stands_alone = chunk and not chunk[0].isspace() and not chunk[-1].isspace()
        ids = self[chunk] = self._ids(" " + chunk) if stands_alone else None
        return ids

    def encode(self, text: str) -> bytes:
        if PLAIN_TEXT(text) and not self.special(text):
            return np.array(self._plain(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, rest)) if not first[-1:].isspace() \
                else self._spaced(text)
        except TypeError:  # a chunk that doesn't stand alone
            return self._spaced(text)

    def _spaced(self, text: str) -> bytes:
        first, *rest = BEFORE_WORD.split(text)
        return self._ids(first) + b"".join([self._ids(" " + chunk) for chunk in rest])


@cache
def encoder(path: str) -> Encoder:
    """One encoder per process and file."""
    return Encoder(path)
