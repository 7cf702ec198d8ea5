"""Periodic runs against trying every period at every word."""

import random
import re

import numpy as np
import pyarrow as pa

from tillhouse.llm import repeats
from tillhouse.llm import words as wd


def all_runs(words):
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and not any((i, length, p) in out for p in range(1, q) if q % p == 0):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def made_up_texts(rng, n):
    """Nested repeats over few words, between other words."""
    def piece(depth):
        if not depth or rng.random() < 0.3:
            return [rng.choice(["a", "b", "A", "ab", "é"]) for _ in range(rng.randrange(1, 6))]
        return (piece(depth - 1) + piece(depth - 1)[:2]) * rng.randrange(1, 8)

    return ["".join(w + rng.choice([" ", "  ", "\t", "\n"]) for w in piece(3) + piece(2))[: rng.choice([400, 4000])] for _ in range(n)]


def test_all_runs_are_found():
    rng = random.Random(3)
    texts = ["", None, " \n", "a", "a " * 5, "a " * 6, "x" + " b" * 7, "a b " * 4, "a b a b a b a"] + made_up_texts(rng, 300)
    texts.insert(7, texts[20])
    for some in (texts, texts[:1], texts[40:41], []):
        column = pa.array(some, pa.string())
        words = wd.scan(column, wd.NOT_SPACE, fold_case=False)
        found = repeats.find_runs(words)
        out = repeats.without_repeats(column, words, found).to_pylist()
        for i, text in enumerate(some):
            own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = all_runs(own)
            assert [tuple(map(int, r)) for r in np.array(found[1:]).T[found[0] == i]] == runs, text
            assert out[i] == collapsed(own, runs)


def test_every_row_has_its_runs(spark):
    texts = [None, "", "to be " * 9 + "or not", "one two three", "again " * 6000, "again " * 6000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as runs", "2 as n_words")
    rows = {r.doc_id: r for r in repeats.find_repeats(df.repartition(1)).collect()}
    assert [rows[i].n_words for i in range(6)] == [0, 0, 20, 3, 6000, 6000]
    assert [[tuple(x) for x in rows[i].runs] for i in range(6)] == [[], [], [(0, 18, 2)], [], [(0, 6000, 1)], [(0, 6000, 1)]]
    assert [rows[i].collapsed for i in range(6)] == ["", "", "to be or not", "one two three", "again", "again"]
    assert repeats.find_repeats(df.limit(0)).count() == 0
