"""Benchmark decontamination with spaced seeds.

A mask looks at some word positions of a window and ignores the others, so a copied passage
is still hit when words at ignored positions were replaced.  The hashes of all masked benchmark
windows are joined with those of all document windows; around each hit the two texts are
aligned word by word, and the overlap is extended as long as it mostly agrees.

Items too short for such an overlap must occur whole and unchanged.  The shortest are everyday
phrases; they leak only where they are the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

# 1 = the word must agree, 0 = it may differ.
MASKS = ("11110111", "110110011011", "1010011101011")
MIN_MATCHED = 12
MIN_INSIDE = 5  # items with fewer words are only compared with whole texts
MISMATCH_COST = 3
GIVE_UP = 9
BLOCK_WORDS = 2_000_000  # benchmark words searched for at once; more are searched in further passes
_FILTER_BITS = 20


class Seeds(NamedTuple):
    """Masked windows of a block of benchmark items, sorted by hash."""

    hash: np.ndarray
    item: np.ndarray
    at: np.ndarray
    words: np.ndarray
    first: np.ndarray
    ids: np.ndarray
    present: np.ndarray


def _masked(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the window that begins at each word, for all that fit."""
    size, odd = max(len(hashes) - len(mask) + 1, 0), wd.mix(np.arange(1, len(mask) + 1, dtype=np.uint64) * np.uint64(len(mask))) | np.uint64(1)
    out = np.full(size, int(mask, 2), np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            out += hashes[j : j + size] * odd[j]
    return wd.mix(out)


def _masks(item_words: np.ndarray) -> list[str]:
    """The spaced masks, and a full one for each length of items that must occur whole."""
    return [*MASKS, *("1" * n for n in np.unique(item_words) if 0 < n < MIN_MATCHED)]


def build_seeds(ids: np.ndarray, texts: pa.Array) -> Seeds:
    w = wd.scan(texts, wd.ALPHANUMERIC)
    owner = np.repeat(np.arange(len(ids)), w.counts())
    hashes, items, places = [], [], []
    for mask in _masks(w.counts()):
        h = _masked(w.hash, mask)
        at = np.flatnonzero(owner[: len(h)] == owner[len(mask) - 1 :]) if len(h) else np.empty(0, np.int64)
        whole = w.counts()[owner[at]] < MIN_MATCHED
        at = at[whole & (w.counts()[owner[at]] == len(mask)) if "0" not in mask else ~whole]
        hashes.append(h[at]), items.append(owner[at]), places.append(at)
    h, item, at = map(np.concatenate, (hashes, items, places))
    order = np.lexsort((at, item, h))
    h, item, at = h[order], item[order], at[order]
    new = np.ones(len(h), bool)  # an item that repeats itself needs one of its equal windows
    new[1:] = (h[1:] != h[:-1]) | (item[1:] != item[:-1])
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[h >> np.uint64(64 - _FILTER_BITS)] = True
    return Seeds(h[new], item[new], at[new], w.hash, w.first, ids, present)


def _extent(agree: np.ndarray) -> int:
    """How far an overlap reaches: to the best balance of agreeing and differing words."""
    value = np.cumsum(np.where(agree, 1, -MISMATCH_COST))
    if not len(value):
        return 0
    dropped = np.flatnonzero(np.maximum.accumulate(value) - value > GIVE_UP)
    value = value[: dropped[0]] if len(dropped) else value
    return int(value.argmax()) + 1 if value.max() > 0 else 0


def find_overlaps(seeds: Seeds, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, first word in the text, words, agreeing words) of each overlap long enough."""
    w = wd.scan(texts, wd.ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), w.counts())
    found = []
    for mask in _masks(np.diff(seeds.first)):
        h = _masked(w.hash, mask)
        at = np.flatnonzero(seeds.present[h >> np.uint64(64 - _FILTER_BITS)])
        at = at[owner[at] == owner[at + len(mask) - 1]]
        low, high = np.searchsorted(seeds.hash, h[at], "left"), np.searchsorted(seeds.hash, h[at], "right")
        n = high - low
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else n
        found.append(np.stack([owner[np.repeat(at, n)], seeds.item[entry], np.repeat(at, n), seeds.at[entry]], 1))
    hits = np.concatenate(found)
    hits = hits[np.lexsort((hits[:, 2], hits[:, 1], hits[:, 0]))]
    last, covered = None, -1
    for text, item, at, place in hits.tolist():
        if (text, item) != last:
            last, covered = (text, item), -1
        if at < covered:
            continue
        back = min(at - w.first[text], place - seeds.first[item])
        ahead = min(w.first[text + 1] - at, seeds.first[item + 1] - place)
        agree = w.hash[at - back : at + ahead] == seeds.words[place - back : place + ahead]
        left, right = _extent(agree[:back][::-1]), _extent(agree[back:])
        matched = int(agree[back - left : back + right].sum())
        size = seeds.first[item + 1] - seeds.first[item]
        if matched >= min(MIN_MATCHED, size) and (size >= MIN_INSIDE or size == w.first[text + 1] - w.first[text]):
            covered = at + right
            yield text, item, int(at - left - w.first[text]), left + right, matched


def _blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The benchmark in blocks of bounded size, so that memory doesn't grow with it."""
    words = F.size(F.split(F.coalesce("text", F.lit("")), r"\s+"))
    n = -(-(benchmark.agg(F.sum(words)).first()[0] or 0) // BLOCK_WORDS)
    for k in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else benchmark
        rows = rows.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").toArrow()
        yield build_seeds(rows["item_id"].to_numpy(zero_copy_only=False), rows["text"])


def _search(documents: DataFrame, benchmark: DataFrame, rows_of, columns: tuple[str, ...]) -> list[DataFrame]:
    """For each block of the benchmark, the rows that ``rows_of(seeds, doc_ids, texts)`` finds in all documents."""
    kinds, parts = ", ".join(f"{c} long" for c in columns), []
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    for seeds in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(tuple(seeds))

        def search(batches, shared=shared):
            own = Seeds(*shared.value)
            for batch in wd.slices(batches):
                rows = rows_of(own, batch["doc_id"].to_pylist(), batch["text"])
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(columns))], columns)

        parts.append(docs.mapInArrow(search, kinds))
    return parts or [documents.sparkSession.createDataFrame([], kinds)]


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per overlap of a document with a benchmark item.

    Columns: doc_id, item_id, first_word (in the document, from 0), n_words, n_matched.  An
    overlap has at least ``MIN_MATCHED`` agreeing words, of which few in a row may differ between.
    Shorter items must occur whole, those under ``MIN_INSIDE`` words as the whole text.  Texts
    without words (null, empty or blank) overlap with nothing.  Repeated rows and items each give
    their own overlaps; an empty table on either side gives no rows.
    """

    def pairs(seeds: Seeds, ids: list, texts: pa.Array) -> list[tuple]:
        return [(ids[t], int(seeds.ids[i]), *rest) for t, i, *rest in find_overlaps(seeds, texts)]

    return reduce(DataFrame.unionByName, _search(documents, benchmark, pairs, ("doc_id", "item_id", "first_word", "n_words", "n_matched")))


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage of a document that benchmark items hold, however many hold it.

    Columns: doc_id, first_word, n_words, n_matched (of the item that agrees most), item_id (the
    smallest) and n_items.  Overlaps are those of ``benchmark_overlaps``.  Repeated rows of a
    document count once, repeated items each; an empty table on either side gives no rows.
    """

    def passages(seeds: Seeds, ids: list, texts: pa.Array) -> list[tuple]:
        found = {}
        for text, item, first, n, matched in find_overlaps(seeds, texts):
            item_id, items, most = found.get((text, first, n), (int(seeds.ids[item]), 0, 0))
            found[text, first, n] = min(item_id, int(seeds.ids[item])), items + 1, max(most, matched)
        return [(ids[text], first, n, *rest) for (text, first, n), rest in found.items()]

    parts = _search(documents, benchmark, passages, ("doc_id", "first_word", "n_words", "item_id", "n_items", "n_matched"))
    blocks = reduce(DataFrame.unionByName, [p.distinct() for p in parts])
    return blocks.groupBy("doc_id", "first_word", "n_words").agg(
        F.max("n_matched").alias("n_matched"), F.min("item_id").alias("item_id"), F.sum("n_items").alias("n_items")
    )


def without_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that overlap with no benchmark item."""
    for seeds in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(tuple(seeds))

        def keep(batches, shared=shared):
            own = Seeds(*shared.value)
            for batch in wd.slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, *_ in find_overlaps(own, batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
