"""Language identification as a mixture of languages per document.

Every language is a distribution over letter trigrams, counted from all labelled texts.  A
word's likelihood under a language is the product of its trigrams; expectation-maximisation
finds each document's language proportions, and the set of languages kept is the one with the
best likelihood after a penalty per further language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

UNDETERMINED = "und"
ROUNDS = 8  # of expectation-maximisation
PENALTY = 2.0  # per further language and logarithm of the word count
_BUCKETS = 1 << 16
_LETTERS = wd.byte_set((0x61, 0x7A), (0x80, 0xFF))
_FOLD = np.where(_LETTERS, np.arange(256), 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """Languages in alphabetical order, and the log-probability of each trigram bucket per language."""

    languages: list[str]
    log_p: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, where words begin, and each text's first word."""
    spaced = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, offsets = wd.text_buffers(spaced)
    folded = np.concatenate([[np.uint32(32)], _FOLD[data], [np.uint32(32)]])
    inside = folded[1:-1] != 32
    at = np.flatnonzero(inside)
    grams = (folded[at] << np.uint32(16)) | (folded[at + 1] << np.uint32(8)) | folded[at + 2]
    begins = np.flatnonzero(folded[at] == 32)
    return (grams * np.uint32(2654435761)) >> np.uint32(16), begins, np.searchsorted(at[begins], offsets)


def train(labelled: DataFrame) -> LanguageModel:
    """Count trigrams of all rows of (text, lang) in one pass; rows without text or lang teach nothing."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in wd.slices(batches):
            names = batch["lang"]
            for lang in pc.unique(names).to_pylist():
                own = _trigrams(batch["text"].filter(pc.equal(names, lang)))[0]
                totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=_BUCKETS)
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(n[seen], pa.int64())], ["lang", "bucket", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    table = np.full((len(languages), _BUCKETS), 0.5)
    row = pc.index_in(counted["lang"], pa.array(languages, pa.string())).to_numpy()
    table[row, counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def _mixtures(model: LanguageModel, texts: pa.Array, rounds: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's proportions over the languages of its selected set, and whether the set explains it.

    It does if the text is likelier under it than if all trigrams were equally likely.  Texts
    without letters have zero proportions.
    """
    grams, begins, first = _trigrams(texts)
    n, size = np.diff(first), len(model.languages)
    result, explained = np.zeros((len(n), size), np.float32), np.zeros(len(n), bool)
    held = np.flatnonzero(n)
    if not len(held) or not size:
        return result, explained
    likelihood = np.stack([np.add.reduceat(p[grams], begins) for p in model.log_p], 1)
    best = likelihood.max(1, keepdims=True)
    likelihood = np.exp(likelihood - best)
    starts, own = first[:-1][held], np.repeat(np.arange(len(held)), n[held])
    share = np.full((len(held), size), 1 / size, np.float32)
    for _ in range(rounds):
        joint = likelihood * share[own]
        share = np.add.reduceat(joint / joint.sum(1, keepdims=True), starts, axis=0) / n[held][:, None]
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    top, chosen = np.full(len(held), -np.inf), share
    for k in range(1, size + 1):
        kept = np.where(rank < k, share, 0)
        kept /= kept.sum(1, keepdims=True)
        joint = np.maximum((likelihood * kept[own]).sum(1), 1e-30)
        value = np.add.reduceat(np.log(joint), starts) - penalty * (k - 1) * np.log1p(n[held])
        chosen = np.where((value > top)[:, None], kept, chosen)
        top = np.maximum(top, value)
    result[held] = chosen
    by_chance = np.diff(begins, append=len(grams)) * np.log(_BUCKETS)
    explained[held] = top + np.add.reduceat(best[:, 0] + by_chance, starts) > 0
    return result, explained


def _lettered(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def predict(model: LanguageModel, texts: pa.Array, rounds: int = ROUNDS, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Main language, its proportion, and the selected set as ``lang:proportion`` per text."""
    mixture, _ = _mixtures(model, texts, rounds, penalty)
    known = _lettered(texts) & (mixture.sum(1) > 0)
    names = np.array([*model.languages, UNDETERMINED], object)
    main = np.where(known, mixture.argmax(1) if len(model.languages) else 0, len(names) - 1)
    score = np.where(known, mixture.max(1, initial=0), 0.0).clip(0, 1)
    sets = [
        ",".join(f"{names[j]}:{row[j]:.2f}" for j in np.argsort(-row, kind="stable") if row[j] >= 0.005) if k else ""
        for row, k in zip(mixture, known)
    ]
    return names[main], score, sets


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred, score (proportion of that language) and the selected ``languages``.

    ``und`` with score 0 for texts that are null or hold no letter, and for all texts when the
    model has no language.  Only doc_id and text are read.  Ties go to the first language in alphabetical order.
    """

    def label(batches):
        for batch in wd.slices(batches):
            main, score, sets = predict(model, batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(main, pa.string()), pa.array(score, pa.float64()), pa.array(sets, pa.string())], ["doc_id", "lang_pred", "score", "languages"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(label, "doc_id long, lang_pred string, score double, languages string")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, by a checksum of the id, that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def with_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, all columns kept, whose text is in languages of the model.

    Texts go if they are null, hold no letter, or are no likelier as a mixture of the model's
    languages than as letters drawn at random.  Repeated rows are treated alike.
    """

    def keep(batches):
        for batch in wd.slices(batches):
            _, explained = _mixtures(model, batch["text"], ROUNDS, PENALTY)
            yield batch.filter(pa.array(explained & _lettered(batch["text"])))

    return documents.mapInArrow(keep, documents.schema)
