"""Splitting and hashing the words of Arrow text columns with numpy.

Works on the UTF-8 bytes of a whole column at once.  Every character outside
ASCII consists of bytes of 128 and more, so byte classes over ASCII give the
same words as the equivalent character classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Texts handled together hold about this many bytes; a longer text is handled alone."""

_BLOCK = 1 << 20


class WordKind:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: list[tuple[int, int]], fold_case: bool):
        self.in_word = np.ones(256, dtype=bool)
        for first, last in separators:
            self.in_word[first:last + 1] = False
        values = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if fold_case:
            upper = np.arange(ord("A"), ord("Z") + 1)
            self.in_word[upper] = self.in_word[upper + 32]
            values[upper] = values[upper + 32]
        self.values = np.where(self.in_word, values, np.uint64(0))


SPACED = WordKind([(0x20, 0x20), (0x09, 0x0D)], fold_case=True)
"""Runs of anything but ASCII white space, A-Z read as a-z."""

ALPHANUMERIC = WordKind([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)], fold_case=True)
"""Runs of ASCII letters, digits and all characters outside ASCII, A-Z read as a-z."""


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of texts.

    Offsets has one entry more than the run has rows and starts at 0.  A null
    text has no bytes.
    """
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield row, stop, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: WordKind) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word; no word crosses from one text into the next."""
    inside = kind.in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    up = np.full(size, base, dtype=np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; no two inputs share a result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: WordKind) -> np.ndarray:
    """A 64-bit hash of every word, from running sums of weighted bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        first = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        size = int(ends[stop - 1] - first)
        up, down = _powers(_BLOCK if size <= _BLOCK else size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(kind.values[data[first:first + size]] * up[:size], out=sums[1:])
        begin = starts[word:stop] - first
        out[word:stop] = (sums[ends[word:stop] - first] - sums[begin]) * down[begin]
        word = stop
    return mix(out)


def words_by_text(data: np.ndarray, offsets: np.ndarray, kind: WordKind) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text where its words begin (one entry more than texts)."""
    starts, ends = word_spans(data, offsets, kind)
    return hash_words(data, starts, ends, kind), np.searchsorted(starts, offsets)
