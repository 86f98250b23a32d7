"""Words of Arrow text columns as 64-bit hashes, computed a column at a time.

A text column is one run of UTF-8 bytes. ``Splitter`` finds the words in such
a run and hashes each of them without a Python loop over words, so a task
handles tens of megabytes a second. Word sequences (shingles, windows) get
their hashes from prefix sums over the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes below 0x80 that are neither digits nor lower-case letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123))
SLICE_BYTES = 1 << 21

_STEP = 0x9E3779B97F4A7C15
_SPAN = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


class Words(NamedTuple):
    """The words of rows ``lo`` to ``hi`` of a column; row r has words first[r-lo] to first[r-lo+1]."""

    lo: int
    hi: int
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.hi - self.lo), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


class Splitter:
    """Splits texts at ``separators``; with ``fold``, A-Z count as a-z."""

    def __init__(self, separators: bytes = SPACES, fold: bool = False):
        table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        if fold:
            table[65:91], inside[65:91] = table[97:123], inside[97:123]
        table[~inside] = 0
        self._table, self._inside = table, inside
        self._up, self._down = powers(_STEP, _SPAN), powers(inverse(_STEP), _SPAN)

    def _hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        lo = 0
        while lo < len(starts):
            begin = starts[lo]
            hi = max(lo + 1, int(np.searchsorted(starts, begin + _SPAN)) - 1)
            end = int(starts[hi]) if hi < len(starts) else len(data)
            up, down = self._up, self._down
            if end - begin > _SPAN:  # one very long word, or spaces behind one
                up, down = powers(_STEP, end - begin), powers(inverse(_STEP), 1)
            at = starts[lo:hi] - begin
            out[lo:hi] = np.add.reduceat(self._table[data[begin:end]] * up[: end - begin], at) * down[at]
            lo = hi
        return mix(out)

    def slices(self, column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Words]:
        """The column's words in slices of whole rows of about ``most`` bytes."""
        data, offsets = text_bytes(column)
        lo, n = 0, len(offsets) - 1
        while lo < n:
            hi = min(n, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1))
            part = data[offsets[lo] : offsets[hi]]
            at = offsets[lo : hi + 1] - offsets[lo]
            inside = self._inside[part]
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            edges = at[at < len(part)]
            begins[edges] = inside[edges]
            starts = np.flatnonzero(begins)
            yield Words(lo, hi, self._hashes(part, starts), np.searchsorted(starts, at), starts, part)
            lo = hi

    def ends(self, words: Words) -> np.ndarray:
        """The end of each word in ``words.data``."""
        outside = ~self._inside[words.data]
        stops = np.append(np.flatnonzero(outside), len(words.data))
        ends = stops[np.searchsorted(stops, words.starts)]
        row_ends = np.append(words.starts[1:], len(words.data))
        return np.minimum(ends, row_ends)


class Sequences:
    """Hashes of word sequences: ``of(lo, hi)`` for the words from lo to before hi.

    Sequences with different words get different hashes up to the chance of a
    64-bit collision; each ``seed`` gives an independent family.
    """

    def __init__(self, hashes: np.ndarray, seed: int = 1):
        base = (_STEP * (2 * seed + 1)) % (1 << 64) | 5
        seeded = mix(hashes + np.uint64((seed * 0xD6E8FEB86659FD93) % (1 << 64)))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(seeded * powers(base, len(hashes)), out=self._sums[1:])
        self._down = powers(inverse(base), len(hashes) + 1)

    def of(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self._sums[hi] - self._sums[lo]) * self._down[lo] + (hi - lo).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """For each start that leaves room, the hash of ``length`` words, across row borders too."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        sums = self._sums[length:] - self._sums[:-length]
        return mix(sums * self._down[: len(sums)] + np.uint64(length))


def starts_inside(first: np.ndarray, length: int) -> np.ndarray:
    """The word indexes from which ``length`` words stay within one row."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    skipped = np.repeat(first[:-1] - np.append(0, np.cumsum(room)[:-1]), room)
    return np.arange(int(room.sum())) + skipped
