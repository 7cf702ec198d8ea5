"""Benchmark overlaps against an alignment of every document with every item at every shift."""

import random

import numpy as np

from tillhouse.llm import decontaminate as dc


def brute_force(docs, items):
    """Pairs with a window of 12 words in which at most one differs."""
    found = set()
    for d, doc in docs:
        for i, item in items:
            a, b = (doc or "").lower().split(), (item or "").lower().split()
            for shift in range(-len(b), len(a)):
                same = [0 <= shift + k < len(a) and a[shift + k] == b[k] for k in range(len(b))]
                if any(sum(same[k : k + 13]) >= 12 for k in range(len(b) - 12)):
                    found.add((d, i))
    return found


def test_copies_with_replaced_words_are_found(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [(i, words(rng.randrange(15, 50))) for i in range(20)]
    docs = []
    for d in range(60):
        copy = list(rng.choice(items)[1])
        for at in range(5, len(copy), 14):
            copy[at] = "replaced"
        docs.append((d, " ".join(words(rng.randrange(30)) + (copy if d % 3 else copy[:5]) + words(20))))
    items = [(i, " ".join(w).upper()) for i, w in items] + [(98, None), (99, "too short"), (97, "w1 " * 30)]
    docs += [(100, None), (101, ""), (102, "w1 " * 50000), (103, "w1")]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "text as hash")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dc.benchmark_overlaps(d, b).collect()}
    assert got == brute_force([x for x in docs if x[0] != 102], items) | {(102, 97)}
    kept = dc.without_overlaps(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {x for x, _ in docs} - {x for x, _ in got}
    assert dc.benchmark_overlaps(d, b.limit(0)).count() == dc.benchmark_overlaps(d.limit(0), b).count() == 0


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_WORDS", 30)
    text = " ".join(f"t{i}" for i in range(20))
    b = spark.createDataFrame([(i, text + f" end{i}") for i in range(8)], "item_id long, text string")
    rows = dc.benchmark_overlaps(spark.createDataFrame([(1, "a b " + text)], "doc_id long, text string"), b).collect()
    assert sorted(r.item_id for r in rows) == list(range(8))
    assert {(r.first_word, r.n_words, r.n_matched) for r in rows} == {(2, 20, 20)}


def test_extent_stops_at_disagreement():
    agree = np.array([1, 1, 1, 1, 0, 1, 1, 1, 1, 0, 0, 0, 0, 1], bool)
    assert dc._extent(agree) == 9 and dc._extent(~agree) == 0 and dc._extent(agree[:0]) == 0


def test_short_items_occur_whole(spark):
    items = [(1, "The quick brown fox jumps"), (2, "what is the boiling point of pure water at sea"), (3, "Yes"), (4, "not sure"), (5, "..."), (6, "")]
    docs = [
        (1, "see the quick, brown fox jumps over"), (2, "the quick red fox jumps"), (3, "yes"), (4, "yes it is"), (5, "I am not sure"),
        (6, "Not sure!"), (7, "so what is the boiling point of pure water at sea level"), (8, "what is the boiling point of pure water at home"),
        (9, ""), (10, None), (11, "..."), (12, "the quick brown fox"),
    ]
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_matched) for r in dc.benchmark_overlaps(d, b).collect()}
    assert got == {(1, 1, 1, 5), (3, 3, 0, 1), (6, 4, 0, 2), (7, 2, 1, 10)}
    assert {r.doc_id for r in dc.without_overlaps(d, b).collect()} == {x for x, _ in docs} - {1, 3, 6, 7}


def test_shared_passage_gives_a_row_per_document(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_WORDS", 3000)
    text = " ".join(f"t{i}" for i in range(20))
    b = spark.createDataFrame([(i, f"{text} own{i}") for i in range(300)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"a b {text} c{i}") for i in range(200)] + [(0, f"a b {text} c0")], "doc_id long, text string")
    rows = dc.leaked_passages(docs, b).collect()
    assert sorted(r.doc_id for r in rows) == list(range(200))
    assert {(r.first_word, r.n_words, r.n_matched, r.item_id, r.n_items) for r in rows} == {(2, 20, 20, 0, 300)}
    assert dc.leaked_passages(docs, b.limit(0)).count() == dc.leaked_passages(docs.limit(0), b).count() == 0
