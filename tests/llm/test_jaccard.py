"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from tillhouse.llm import jaccard


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    top = {d: d for d in sets}

    def root(d):
        while top[d] != d:
            d = top[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                top[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [None, "", " \n\t", "one", "ONE", "one two", "one  two\n", "a b c d", "A b c d", "é É ß", "x " * 9000, "x " * 8999]
    shared = [f"s{i}" for i in range(60)]
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 6, 12, 40, 150, 700]))]
        base += shared if rng.random() < 0.4 else []
        made += [" ".join(edited(rng, base, rng.randrange(1 + len(base) // 30))) for _ in range(rng.randrange(1, 7))]
    rng.shuffle(made)
    return list(enumerate(made))


@pytest.mark.parametrize("size, percent, block", [(4, 85, 2048), (5, 80, 7), (1, 60, 3)])
def test_equals_all_pairs(spark, rows, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block)  # small blocks split the clusters
    df = spark.createDataFrame([(d, t, "extra", 1) for d, t in rows], "doc_id long, text string, component string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.shingle_components(df.repartition(3), size, percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_empty_table_and_kept_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.shingle_components(empty).count() == 0
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (2, None), (4, ""), (5, "other words in this text here")]
    kept = jaccard.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]
