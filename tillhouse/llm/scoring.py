"""Document scores from a masked language model.

Every word is predicted from both sides.  A small network with one hidden layer turns the classes of
the two neighbours into a distribution over the class in between; within a class, words have their
corpus frequency.  The corpus is counted completely, and what is counted grows with it:

* Words are counted one by one.  Ordered by frequency, they are cut into classes, so that the most
  frequent have their own.  The rarest, beyond ``KNOWN_WORDS``, form one class and are spelled out.
* Phrases are counted together with two words on either side.  Where a phrase occurs ``m`` more times
  in the corpus, its words are that much less surprising: their log-probabilities shrink by
  ``m / (m + RECALL)``, a log-linear mixture with a memory that is sure of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd
from tillhouse.llm.graph import materialize

KNOWN_WORDS = 1 << 19  # words whose frequency every task holds (8 MB)
CLASSES = 64
_RARE, _EDGE = CLASSES - 2, CLASSES - 1  # the class of all other words, and the text's edge
BYTE_COST = 2.0  # what a byte of a spelled word takes from the log-likelihood, about three bits
PHRASE_WORDS = 16
RECALL = 4
_COMMON = 100_000  # phrases with more than this fraction of all occurrences: fewer than this many


class MaskedModel(NamedTuple):
    known: np.ndarray  # word hashes, ascending
    word_class: np.ndarray  # per known word, and last for all others
    log_word: np.ndarray  # per known word, given its class
    log_class: np.ndarray  # [left class, right class, class]


def _word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) for every word of all texts, by hash."""

    def count(batches):
        for batch in wd.slices(batches):
            word, n = np.unique(wd.scan(batch["text"], wd.NOT_SPACE).hash, return_counts=True)
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known words with their class and log-frequency in it; the last class is that of all others."""
    counts = materialize(_word_counts(documents), "words")
    band = F.floor(F.log2("n") * 16).alias("band")
    sizes = sorted(((r.band, r.words) for r in counts.groupBy(band).agg(F.count("*").alias("words")).collect()), reverse=True)
    fits = np.cumsum([n for _, n in sizes]) <= KNOWN_WORDS
    lowest = min((b for (b, _), ok in zip(sizes, fits) if ok), default=1 << 20)
    known = counts.where(band >= lowest).toArrow()
    word, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy().astype(float)
    order = np.lexsort((word, -n))
    share = np.cumsum(np.sqrt(n[order])) - np.sqrt(n[order])  # roots keep classes of frequent words small
    own = np.empty(len(n), np.int64)
    own[order] = np.unique((share * _RARE / max(np.sqrt(n).sum(), 1)).astype(int), return_inverse=True)[1]
    log_word = np.log(n / np.bincount(own, n, CLASSES)[own])
    by_hash = np.argsort(word)
    return word[by_hash], np.append(own[by_hash], _RARE), log_word[by_hash]


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each word stands among the known ones; one past the last for others."""
    at = np.searchsorted(known, hashes)
    found = np.zeros(len(at), bool)
    inner = at < len(known)
    found[inner] = known[at[inner]] == hashes[inner]
    return np.where(found, at, len(known))


def _neighbours(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.full(len(classes), _EDGE), np.full(len(classes), _EDGE)
    left[1:], right[:-1] = classes[:-1], classes[1:]
    inner = first[(first > 0) & (first < len(classes))]
    left[inner], right[inner - 1] = _EDGE, _EDGE
    return left, right


def fit_network(windows: np.ndarray, hidden: int = 24, steps: int = 400, rate: float = 0.02, seed: int = 3) -> np.ndarray:
    """Log-probabilities [left, right, class] of a network trained on counted windows, all at once with Adam."""
    n, rng = windows.shape[0], np.random.default_rng(seed)
    target = windows.reshape(n * n, n).astype(np.float32)
    total = target.sum()
    seen = target.sum(1, keepdims=True) / max(total, 1)
    target = target / max(total, 1)
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in ((n, hidden), (n, hidden), (hidden, n))] + [np.zeros(n, np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def forward() -> tuple[np.ndarray, np.ndarray]:
        left, right, out, bias = weights
        h = np.tanh(left[:, None, :] + right[None, :, :]).reshape(n * n, hidden)
        score = h @ out + bias
        score -= score.max(1, keepdims=True)
        return h, score - np.log(np.exp(score).sum(1, keepdims=True))

    for step in range(1, steps + 1 if total else 1):
        h, log_p = forward()
        wrong = np.exp(log_p) * seen - target
        inner = ((wrong @ weights[2].T) * (1 - h * h)).reshape(n, n, hidden)
        for w, (m, v), g in zip(weights, moments, (inner.sum(1), inner.sum(0), h.T @ wrong, wrong.sum(0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return forward()[1].reshape(n, n, n)


def _window_counts(documents: DataFrame, known: np.ndarray, word_class: np.ndarray) -> np.ndarray:
    """How often each class stands between each two, over all texts."""
    shared = documents.sparkSession.sparkContext.broadcast((known, word_class))

    def count(batches):
        known, word_class = shared.value
        total = np.zeros(CLASSES**3, np.int64)
        for batch in wd.slices(batches):
            w = wd.scan(batch["text"], wd.NOT_SPACE)
            own = word_class[_places(known, w.hash)]
            left, right = _neighbours(own, w.first)
            total += np.bincount((left * CLASSES + right) * CLASSES + own, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen])], ["cell", "n"])

    rows = documents.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES**3, np.int64)
    table[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape((CLASSES,) * 3)


def train(documents: DataFrame) -> MaskedModel:
    """Count all documents twice (words, then class windows) and fit the network on the sums."""
    known, word_class, log_word = _vocabulary(documents)
    return MaskedModel(known, word_class, log_word, fit_network(_window_counts(documents, known, word_class)))


def _phrases(words: wd.Words) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin, and their hashes, which cover two more words on either side.

    Every word is in one phrase.  Cuts depend on the words around them, so equal passages have equal phrases.
    """
    h, n = words.hash, len(words.hash)
    text_of = np.repeat(np.arange(len(words.first) - 1), words.counts())
    cut = np.ones(n, bool)
    cut[1:] = (wd.mix(h[:-1] * np.uint64(3) + h[1:]) >> np.uint64(61) == 0) | (text_of[1:] != text_of[:-1])
    at = np.arange(n) - np.maximum.accumulate(np.where(cut, np.arange(n), 0))
    at %= PHRASE_WORDS
    begin = np.flatnonzero(at == 0)
    if not n:
        return begin, h
    odd = wd.mix(np.arange(1, PHRASE_WORDS + 5, dtype=np.uint64)) | np.uint64(1)
    value = np.add.reduceat(h * odd[at], begin)
    end = np.append(begin[1:], n)
    for place, side in enumerate((begin - 2, begin - 1, end, end + 1)):
        near = np.clip(side, 0, n - 1)
        inside = (near == side) & (text_of[near] == text_of[begin])
        value += np.where(inside, h[near], np.uint64(0)) * odd[PHRASE_WORDS + place]
    return begin, wd.mix(value)


def _predicted(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Per row the network's log-likelihood, whole and by phrase."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    kinds = "row long, doc_id long, n_words long, log_p double, phrases array<struct<phrase:long,log_p:float>>"

    def predict(batches):
        own = MaskedModel(*shared.value)
        for batch in wd.slices(batches):
            w = wd.scan(batch["text"], wd.NOT_SPACE)
            place = _places(own.known, w.hash)
            classes = own.word_class[place]
            value = own.log_class[(*_neighbours(classes, w.first), classes)].astype(float)
            known = place < len(own.known)
            value[known] += own.log_word[place[known]]
            value[~known] -= BYTE_COST * (w.end - w.start)[~known]
            sums = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
            begin, phrase = _phrases(w)
            part = np.diff(sums[np.append(begin, len(value))]) if len(begin) else np.empty(0)
            pairs = pa.StructArray.from_arrays([pa.array(phrase.view(np.int64)), pa.array(part, pa.float32())], ["phrase", "log_p"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, w.first), pa.int32()), pairs)
            columns = [batch["row"], batch["doc_id"], pa.array(w.counts(), pa.int64()), pa.array(np.diff(sums[w.first])), lists]
            yield pa.record_batch(columns, ["row", "doc_id", "n_words", "log_p", "phrases"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, kinds)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Per row: doc_id, n_words, log_likelihood (sum over words) and score (mean per word).

    Both are 0 for texts without words (null, empty or blank).  Whole texts are scored, and phrases are
    counted over all ``documents``: repeated rows and copies recall each other.  Each repeated row gives
    a row, an empty table none.  Only doc_id and text are read.
    """
    rows = materialize(_predicted(documents, model), "predicted")  # also fixes the row numbers
    phrases = rows.select("row", F.inline("phrases"))
    repeated = materialize(phrases.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1"), "phrases")
    # A phrase that holds a large share of all occurrences would gather them in one task: those few are broadcast.
    often = (repeated.agg(F.sum("n")).first()[0] or 0) / _COMMON
    common = F.broadcast(repeated.where(F.col("n") > often + 1))
    found = phrases.join(common, "phrase").unionByName(
        phrases.join(common, "phrase", "left_anti").join(repeated.where(F.col("n") <= often + 1), "phrase")
    )
    others = F.col("n") - 1
    recalled = found.groupBy("row").agg(F.sum(F.col("log_p") * others / (others + RECALL)).alias("recalled"))
    total = F.col("log_p") - F.coalesce("recalled", F.lit(0.0))
    return rows.drop("phrases").join(recalled, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), (total / F.greatest("n_words", F.lit(1))).alias("score")
    )
