"""Words and word k-grams of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a maximal run of digits, letters and non-ASCII characters; A-Z counts
as a-z.  Every function works on one Arrow column of texts, so a task looks at
a batch in a few vectorised passes instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in slices of about this many bytes, so temporary arrays stay small: a step needs about
# a hundred bytes for each byte of a slice.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_runs(ends: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs (first, last) of at most ``max_bytes``, or of one larger row; ``ends`` are running sums of sizes from 0."""
    first, n = 0, len(ends) - 1
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null texts are empty.

    A slice holds at least one text, so a text longer than ``max_bytes`` gets a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for first, last in row_runs(offsets, max_bytes):
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


class PrefixSums:
    """Hashes of any stretch of an array of bytes, from one pass over it."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values
        self._powers = self._inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        n = len(data)
        if len(self._powers) <= n:
            size = max(n, SLICE_BYTES) + 1
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[:n], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair; it depends on the bytes alone."""
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])


class ByteHasher(PrefixSums):
    """Stretches of bytes as they are."""

    def __init__(self) -> None:
        super().__init__(mix(np.arange(1, 257, dtype=np.uint64)))


class Words(NamedTuple):
    """``hashes[bounds[d]:bounds[d + 1]]`` are the word hashes of text ``d``."""

    hashes: np.ndarray
    bounds: np.ndarray


class WordHasher(PrefixSums):
    """Hashes the words of text slices."""

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        upper = (codes >= 0x41) & (codes <= 0x5A)
        folded = np.where(upper, codes + np.uint64(0x20), codes)
        super().__init__(mix(folded + np.uint64(1)))
        self._is_word = (codes >= 0x80) | ((codes >= 0x30) & (codes <= 0x39)) | upper | ((codes >= 0x61) & (codes <= 0x7A))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        if not n:
            return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
        inside = self._is_word[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.load(data)
        return Words(self.hashes(first, last), np.searchsorted(first, offsets))


def ngram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` consecutive words starting at each position that has that many after it."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _BASE
        out += hashes[j : j + n]
    return mix(out)


def within(bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, texts) of the k-grams that lie inside one text, given the texts' word bounds."""
    counts = np.maximum(np.diff(bounds) - (k - 1), 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate(([0], np.cumsum(counts)))[:-1]
    return np.arange(counts.sum()) - before[texts] + bounds[texts], texts
