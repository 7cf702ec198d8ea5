"""Packing tokenised documents into fixed windows by minimum bin slack.

Documents are cut into whole windows; what is left of each joins a pool.  To fill a window, a
bitset holds every sum that the pool's remaining lengths can reach; the sum closest to the
capacity is traced back to how many pieces of each length it takes.
"""

from __future__ import annotations

import functools
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

CAPACITY = 2048
END_OF_DOCUMENT = 1
POOL = 4096  # pieces held at most
_RESERVE = 512  # pieces kept for later windows while documents still come
_OUT_TOKENS = 1 << 20

# How byte-level BPE vocabularies split text before merging; possessive, which changes no match.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@functools.lru_cache(maxsize=2)
def byte_bpe(definition: str) -> tiktoken.Encoding:
    """An encoder for the text of a byte-level BPE ``tokenizer.json`` whose ids follow merge order.

    With all special tokens allowed, it gives the ids that the tokenizers library gives, several
    times faster.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is the largest that fits ``room``."""
    mask, reach = (1 << (room + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & mask
            left -= take
            take *= 2
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= length * take
    return dict(taken)


class Packer:
    """Packs pieces (doc_id, start, doc_tokens, ids) that arrive one after the other."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, total, ids in pieces:
            yield doc, start, len(ids), total, self.sequence, offset, ids
            offset += len(ids)
        self.sequence += 1

    def _take(self, length: int, n: int = 1) -> list[tuple]:
        own = self.pool[length]
        pieces = [own.pop() for _ in range(n)]
        self.held -= n
        if not own:
            del self.pool[length]
        return pieces

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.capacity
        for at in range(0, whole, self.capacity):
            yield from self._emit([(doc, at, len(ids), ids[at : at + self.capacity])])
        if whole < len(ids):
            self.pool[len(ids) - whole].append((doc, whole, len(ids), ids[whole:].copy()))
            self.held += 1
        if self.held >= POOL:
            yield from self._fill(_RESERVE)

    def _fill(self, reserve: int) -> Iterator[tuple]:
        """Full windows, each begun with the longest piece left; pieces that fill none stay."""
        unfit = []
        while self.held > reserve:
            longest = max(self.pool)
            begun = self._take(longest)
            more = fullest({k: len(v) for k, v in self.pool.items()}, self.capacity - longest)
            if longest + sum(k * n for k, n in more.items()) == self.capacity:
                yield from self._emit(begun + [p for k, n in more.items() for p in self._take(k, n)])
            else:
                unfit += begun
        for piece in unfit:
            self.pool[len(piece[3])].append(piece)
            self.held += 1

    def finish(self) -> Iterator[tuple]:
        """The rest: cut to full windows, then to lengths that are powers of two, which need no padding."""
        yield from self._fill(0)
        rest = [p for own in self.pool.values() for p in own]
        left = sum(len(p[3]) for p in rest)
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            window, room = [], size
            while room:
                doc, start, total, ids = rest.pop()
                if len(ids) > room:
                    rest.append((doc, start + room, total, ids[room:]))
                    ids = ids[:room]
                window.append((doc, start, total, ids))
                room -= len(ids)
            yield from self._emit(window)
            left -= size


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document in a training sequence.

    doc_id, start (the document's tokens before the piece), length, doc_tokens (all of the document,
    with the closing id 1), sequence_id, offset in the sequence, and the ids as little-endian
    unsigned 32-bit numbers.  Null and empty texts are the closing id alone.  Repeated rows are
    packed each.  A sequence is full or as long as a power of two, so none needs padding.  Each
    partition is packed by itself, in one pass and without a shuffle; memory holds at most
    ``POOL`` pieces shorter than a window besides the current text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    names = re.findall(r"(\w+) \w+", PIECES)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        *numbers, ids = zip(*rows)
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in numbers), pa.array([x.tobytes() for x in ids], pa.binary())], names)

    def pack(batches):
        encode: Callable = functools.partial(byte_bpe(definition.value).encode, allowed_special="all")
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        rows, size = [], 0
        for batch in wd.slices(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "")
                ids.append(END_OF_DOCUMENT)
                rows.extend(packer.add(doc, np.array(ids, "<u4")))
                size += len(ids)
                if size > _OUT_TOKENS and rows:
                    yield table(rows)
                    rows, size = [], 0
        rows.extend(packer.finish())
        if rows:
            yield table(rows)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
