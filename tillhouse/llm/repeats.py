"""Periodic runs of words, by internal pattern matching.

Blocks of every power of two in length are looked up in the words right after them.  The starts of
a block within one block length lie on a progression, whose step is the block's smallest period; a
block that lies in a run and covers a period of it has the run's period as its step.  A suffix array
puts equal blocks next to each other, and a wavelet tree over it gives the next start of a block
after a position.  Many texts share one array, with words that differ from text to text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

MIN_LENGTH = 6  # words
MIN_REPEATS = 4  # periods


class Blocks(NamedTuple):
    """Blocks that occur more than once: size, place, and range of equal blocks in the suffix array."""

    size: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _class_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)


def sort_suffixes(symbols: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, Blocks]:
    """The suffix array, by doubling, and the blocks met on the way.

    ``offsets`` are places within a text; blocks start at every multiple of half their size.
    Suffixes are compared up to the first power of two from ``longest`` on.  Every text ends in a
    symbol of its own.
    """
    n, size, found = len(symbols), 1, []
    order = np.argsort(symbols)
    slots, keys, rank = np.arange(n), symbols[order], np.empty(n, np.int64)
    while True:
        # Suffixes in ``slots`` are sorted by their first ``size`` symbols, where ``keys`` tell them apart.
        starts = _class_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        low, count = np.repeat(slots[starts], sizes), np.repeat(sizes, sizes)
        rank[order[slots]] = low
        slots, low, count = slots[count > 1], low[count > 1], count[count > 1]
        own = order[slots]
        chosen = offsets[own] % max(1, size // 2) == 0
        found.append(Blocks(np.full(chosen.sum(), size), own[chosen], low[chosen], (low + count)[chosen]))
        if not len(slots) or size >= longest:
            return order, Blocks(*map(np.concatenate, zip(*found)))
        keys = low * n + rank[own + size]
        by = np.argsort(keys)
        keys, order[slots] = keys[by], own[by]
        size *= 2


class WaveletTree:
    """Range queries over an array of small numbers; each level keeps one bit of all of them."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0) + 1).bit_length())):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    @staticmethod
    def _descend(zeros: np.ndarray, low: np.ndarray, high: np.ndarray, one: np.ndarray, at: tuple[np.ndarray, np.ndarray]):
        return np.where(one, zeros[-1] + low - at[0], at[0]), np.where(one, zeros[-1] + high - at[1], at[1])

    def successor(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The smallest number above ``after`` in each range [low, high), or -1."""
        bound, l, h, rank = after + 1, low, high, np.zeros(len(low), np.int32)
        for bit, zeros in self.levels:  # how many are smaller than the bound
            at = zeros[l], zeros[h]
            one = (bound >> bit & 1).astype(bool)
            rank += np.where(one, at[1] - at[0], 0)
            l, h = self._descend(zeros, l, h, one, at)
        out = np.full(len(low), -1, np.int32)
        some = np.flatnonzero(rank < high - low)
        rank, l, h, value = rank[some], low[some], high[some], np.zeros(len(some), np.int32)
        for bit, zeros in self.levels:  # the one with that many before it
            at = zeros[l], zeros[h]
            one = rank >= at[1] - at[0]
            rank -= np.where(one, at[1] - at[0], 0)
            value |= one.astype(np.int32) << bit
            l, h = self._descend(zeros, l, h, one, at)
        out[some] = value
        return out


def _agreeing(symbols: np.ndarray, at: np.ndarray, step: np.ndarray, most: int, direction: int) -> np.ndarray:
    """How many symbols in a row, below ``most``, equal those ``step`` later."""
    i = at[:, None] + direction * np.arange(most)
    same = symbols[np.clip(i, 0, len(symbols) - 1)] == symbols[np.clip(i + step[:, None], 0, len(symbols) - 1)]
    same[:, -1] = False
    return np.argmin(same, axis=1)


def find_runs(words: wd.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of every run, sorted by text, start and period."""
    counts = words.counts()
    # Each text's words between symbols that occur nowhere else.
    text = np.repeat(np.arange(len(counts)), counts + 1)
    first = np.concatenate([[0], np.cumsum(counts + 1)]) + 1
    offsets = np.concatenate([[0], np.arange(len(text)) + 1 - first[text]])
    symbols = wd.mix(np.arange(len(text) + 1, dtype=np.uint64) + np.uint64(1 << 40))
    inside = np.flatnonzero(offsets[1:] < counts[text]) + 1
    text = np.concatenate([[0], text])
    symbols[inside] = wd.mix(words.hash ^ wd.mix(text[inside].astype(np.uint64) + np.uint64(1)))

    order, blocks = sort_suffixes(symbols, offsets, int(counts.max(initial=0)) // 2)
    here = offsets[blocks.at].astype(np.int32)
    step = WaveletTree(offsets[order].astype(np.int32)).successor(blocks.low, blocks.high, here) - here
    # Longer steps belong to longer blocks, shorter ones to shorter blocks.
    near = np.flatnonzero((2 * step > blocks.size) & (step <= blocks.size))
    near = near[np.lexsort((blocks.at[near], step[near]))]
    at, step, size = blocks.at[near], step[near].astype(np.int64), blocks.size[near]

    # Blocks with one step that touch belong together; the ends lie less than half a block further.
    begins = np.ones(len(at), bool)
    begins[1:] = (step[1:] != step[:-1]) | (at[1:] > at[:-1] + size[:-1])
    begins = np.flatnonzero(begins)
    start, end = at[begins], (at + size)[np.append(begins[1:], len(at)) - 1] if len(at) else at
    step, size = step[begins], size[begins]
    for s in np.unique(size[size > 1]):
        own = np.flatnonzero(size == s)
        start[own] -= _agreeing(symbols, start[own] - 1, step[own], s // 2 + 1, -1)
        end[own] += _agreeing(symbols, end[own], step[own], s // 2 + 1, 1)
    length = end - start + step
    keep = np.flatnonzero(length >= np.maximum(MIN_LENGTH, MIN_REPEATS * step))
    keep = keep[np.lexsort((step[keep], start[keep]))]
    return text[start[keep]], offsets[start[keep]], length[keep], step[keep]


def without_repeats(texts: pa.Array, words: wd.Words, runs: tuple[np.ndarray, ...]) -> pa.Array:
    """The texts with one space between words and only the first period of every run."""
    text, start, length, period = runs
    depth = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(depth, words.first[text] + start + period, 1)
    np.add.at(depth, words.first[text] + start + length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    first = np.searchsorted(kept, words.first)  # each text's first kept word
    data, _ = wd.text_buffers(texts)
    size = words.end[kept] - words.start[kept] + 1  # with a space
    last = first[1:][first[1:] > first[:-1]] - 1
    size[last] -= 1
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[kept] - ends + size, size)
    out = data[np.minimum(source, len(data) - 1)]
    out[np.delete(ends, last) - 1] = 0x20
    offsets = np.concatenate([[0], ends])[first].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(out))


RUNS = "array<struct<start: long, length: long, period: long>>"


def find_repeats(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in every text: doc_id, n_words, runs, collapsed.

    A run is a longest stretch of words in which words one period apart are identical, case
    included; it holds at least ``MIN_REPEATS`` periods and ``MIN_LENGTH`` words.  ``runs`` are
    sorted by start (a word number from 0) and period.  ``collapsed`` keeps of every run its first
    period only, with one space between words.  Null and empty texts have no words; repeated rows
    give a row each, an empty table gives none, and other columns are ignored.  There is no
    shuffle; a task holds a few megabytes of text or one longer text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.slices(batches):
            words = wd.scan(batch["text"], wd.NOT_SPACE, fold_case=False)
            runs = find_runs(words)
            fields = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs[1:]], ["start", "length", "period"])
            bounds = pa.array(np.searchsorted(runs[0], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(bounds, fields), without_repeats(batch["text"], words, runs)],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
