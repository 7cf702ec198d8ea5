"""Vectorised word scanning over Arrow text columns.

Texts stay in Arrow's UTF-8 buffers: words are runs of bytes from a given set, and
each gets a 64-bit hash.  No text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_SEGMENT = 1 << 16
_BASE = 0x2545F4914F6CDD1D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        steps = np.full(max(n, _SEGMENT * 2), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base]


def byte_set(*ranges: tuple[int, int], negate: bool = False) -> np.ndarray:
    """A lookup table over byte values; ranges are inclusive."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return ~table if negate else table


NOT_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D), negate=True)
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges, hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # per text, and one past the last word

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few megabytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def scan(texts: pa.Array, members: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash every maximal run of ``members`` bytes in each text, with A-Z read as a-z unless told otherwise."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    data, offsets = text_buffers(texts)
    inside = members[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends its last word
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _SEGMENT, "right")))
        size = int(end[to - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * _powers(_BASE, size)[:size], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, size)[s]
        at = to
    return Words(start, end, mix(hashes), np.searchsorted(start, offsets))


def hash_phrase(phrase: str, members: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """The word hashes of one phrase."""
    return scan(pa.array([phrase]), members).hash


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has its whole sequence as one run.
    """
    n, total = words.counts(), len(words.hash)
    odd = mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    out = np.zeros(total, np.uint64)
    for j in range(size):
        out += padded[j : j + total] * odd[j]
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = words.hash[words.first[i] : words.first[i + 1]]
        out[words.first[i]] = (own * odd[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    first = np.concatenate([[0], np.cumsum(runs)])
    keep = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    return mix(out[keep]), first
