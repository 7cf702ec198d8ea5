"""SentencePiece BPE ids from a table of last tokens.

The encoding of every prefix of a text ends in exactly one token.  An automaton finds the pieces
that end at each position; the right one is the piece that stays apart from the last token of the
prefix before it.  Reading the table from the end gives the ids.  Time grows with the length of
the text, also where it has no spaces.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

SPACE = "▁"
_KEPT_WORDS = 1 << 19
_KEPT_PAIRS = 1 << 20
_LONGEST_KEPT = 64
_PART = 1 << 20  # characters encoded, or ids decoded, at a time


def merge_steps(text: str, scores: dict[str, float]) -> tuple[list[str], list[tuple[float, str, str]]]:
    """Merge a short text by itself: the symbols left, and each state on the way.

    A state is the score of the merge that follows it (minus infinity for none), and the first and
    the last symbol.
    """
    symbols, states = list(text), []
    while True:
        best = max(((scores[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in scores), default=None)
        states.append((best[0] if best else -np.inf, symbols[0], symbols[-1]))
        if not best:
            return symbols, states
        i = -best[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does, for BPE models with byte fallback.

    Normalisation and decoding are the library's.  Models with user-defined symbols aren't supported.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(len(lib))
        self.byte_ids = [i for i in ids if lib.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.id_of = {lib.id_to_piece(i): i for i in plain}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in plain}
        # Characters that occur in pieces only are symbols too, written as bytes when they stay alone.
        symbols = sorted(self.scores.keys() | {c for p in self.scores for c in p})
        self.states, self.symbols = [], []
        self.automaton = ahocorasick.Automaton()
        for s in symbols:
            left, states = merge_steps(s, self.scores)
            if len(left) == 1:  # others never come out of merging
                self.automaton.add_word(s, (len(self.symbols), len(s)))
                self.symbols.append(s)
                self.states.append(states)
        self.automaton.make_automaton()
        code = lambda s: np.array([self.id_of[s]], "<u4").tobytes() if s in self.id_of else self._bytes_code(s)
        self.codes = [(code(s), len(s)) for s in self.symbols]  # the ids that stand for each symbol
        # Words can be encoded one by one where no piece crosses from a letter to another character,
        # or from any character to a space.
        letters = "".join(sorted({c for p in self.scores for c in p if c.isalpha()}))
        word = f"(?:{SPACE}+[^{SPACE}{letters}]*|[^{SPACE}{letters}]+)[{letters}]*|[{letters}]+"
        apart = all(re.fullmatch(word, p) for p in self.scores)
        self.words = re.compile(word if apart else "(?s:.+)")
        self.word_start = re.compile(f"(?<!{SPACE}){SPACE}") if apart else None
        # Characters that no piece holds side by side are never merged, whatever is around them.
        self.neighbours = {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}
        self._pairs: dict[int, bool] = {}
        self._word_ids: dict[str, bytes] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined text gives these two tokens."""
        if len(self._pairs) >= _KEPT_PAIRS:
            self._pairs.clear()
        apart = self._pairs[left << 32 | right] = self._never_merge(self.states[left], self.states[right])
        return apart

    def _never_merge(self, left: list[tuple], right: list[tuple]) -> bool:
        # Both sides merge on their own, the best pair first and the leftmost of equals, until
        # their edges would merge with each other.
        i = j = 0
        while True:
            (next_left, _, end), (next_right, start, _) = left[i], right[j]
            across = self.scores.get(end + start, -np.inf)
            if across > next_left and across >= next_right:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if next_left >= next_right and i < len(left) - 1:
                i += 1
            else:
                j += 1

    def encode_word(self, text: str) -> bytes:
        """The ids of normalised text, by the table of last tokens."""
        n, pairs, codes = len(text), self._pairs, self.codes
        last = array("i", [-1]) * (n + 1) if n > _LONGEST_KEPT else [-1] * (n + 1)  # -1: a character that is in no piece
        for end, (token, size) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - size]
                if before >= 0:
                    key = before << 32 | token
                    if not (pairs[key] if key in pairs else self.stay_apart(before, token)):
                        continue
                last[end] = token
        out, at = [], n
        while at:
            code, size = codes[last[at]] if last[at] >= 0 else (self._bytes_code(text[at - 1]), 1)
            out.append(code)
            at -= size
        out.reverse()
        return b"".join(out)

    def _bytes_code(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode()], "<u4").tobytes()

    def _ids_of(self, word: str) -> bytes:
        known = self._word_ids.get(word)
        if known is None:
            cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
            if cuts:
                known = b"".join([self._ids_of(word[i:j]) for i, j in zip([0, *cuts], [*cuts, len(word)])])
            else:
                known = self.encode_word(word)
            if len(word) <= _LONGEST_KEPT:
                if len(self._word_ids) >= _KEPT_WORDS:
                    self._word_ids.clear()
                self._word_ids[word] = known
        return known

    def encode(self, text: str) -> bytes:
        """All ids, begin and end included, as little-endian unsigned 32-bit numbers."""
        text = self.library.normalize(text)
        out, at = [np.array([self.library.bos_id()], "<u4").tobytes()], 0
        while at < len(text):
            cut = self.word_start and self.word_start.search(text, at + _PART)
            to = cut.start() if cut else len(text)
            out.append(b"".join(map(self._ids_of, self.words.findall(text, at, to))))
            at = to
        return b"".join([*out, np.array([self.library.eos_id()], "<u4").tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of ids, a part at a time."""
        numbers, out, at = np.frombuffer(ids, "<u4"), [], 0
        inner = set(self.byte_ids[0x80:0xC0])  # bytes that continue a character
        guard = self.id_of.get("a")
        while at < len(numbers):
            to = at + _PART if guard else len(numbers)
            while to < len(numbers) and int(numbers[to]) in inner:
                to += 1
            part = numbers[at:to].tolist()
            # Only the first part begins a text, where one space goes.
            out.append(self.library.decode([guard, *part])[1:] if at else self.library.decode(part))
            at = to
        return "".join(out)


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """The ids of every text and the text that they decode to: doc_id, ids, decoded.

    ``ids`` holds little-endian unsigned 32-bit numbers with the begin and end ids.  Null texts read
    as empty, which gives these two ids alone; repeated rows give a row each, an empty table gives
    none, and columns other than doc_id and text are ignored.  There is no shuffle; a task holds a
    few megabytes of text or one longer text.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        for batch in wd.slices(batches):
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            decoded = [encoder.decode(i) for i in ids]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")
