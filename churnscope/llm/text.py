"""Shared text helpers: ASCII lower-casing as a column, and hashed words in numpy."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes Spark's fast path."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks_by_size(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes; a longer text is a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


class WordHasher:
    """Hashes every word of many texts at once.

    A word is a run of bytes marked in ``word_bytes``. ``hash`` returns the
    64-bit hashes of all words and, per text, where its words start. With
    ``prefix`` it also returns the hash of each word's first bytes.
    """

    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def hash(self, texts: Sequence[bytes], prefix: int = 0):
        joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        if len(self.up) <= len(joined):
            self.up, self.down = powers(_BASE, len(joined) + 1), powers(_BASE_INVERSE, len(joined) + 1)
        inside = np.zeros(len(joined) + 1, dtype=np.int8)
        inside[1:] = self.word_bytes[joined]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        total = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * self.up[: len(joined)], out=total[1:])
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
        words = mix64((total[ends] - total[starts]) * self.down[starts])
        if not prefix:
            return words, first
        short = np.minimum(ends, starts + prefix)
        return words, first, mix64((total[short] - total[starts]) * self.down[starts] + np.uint64(1))


def byte_mask(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=np.int8)


NOT_SPACE = byte_mask(lambda b: b not in SPACE.encode())
ALNUM = byte_mask(lambda b: b >= 0x80 or chr(b).isalnum())
