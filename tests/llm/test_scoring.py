"""Masked word model: document scores against a direct computation, and fluent texts above shuffled ones."""

import random

import numpy as np
import pyarrow as pa

from tillhouse.llm import scoring


def test_network_learns_the_window():
    windows = np.zeros((4, 4, 4))
    for left in range(4):
        for right in range(4):
            windows[left, right, (left + right) % 4] = 50
    p = np.exp(scoring.fit_network(windows, hidden=16, steps=1500))
    assert np.allclose(p.sum(2), 1, atol=1e-4)
    assert (p.argmax(2) == windows.argmax(2)).all()


def test_order_and_words_matter(spark):
    rng, follow = random.Random(2), {}
    words = [f"w{i}" for i in range(30)]
    for w in words:
        follow[w] = rng.sample(words, 2)

    def chain(n):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return out

    learned = spark.createDataFrame([(i, " ".join(chain(120))) for i in range(80)], "doc_id long, text string")
    model = scoring.train(learned.repartition(3))
    rows = []
    for i in range(40):
        text = chain(60)
        rows += [(3 * i, " ".join(text)), (3 * i + 1, " ".join(rng.sample(text, 60))), (3 * i + 2, " ".join(f"q{rng.random()}" for _ in text))]
    df = spark.createDataFrame(rows + [(900, None), (901, " \n"), (902, "w1"), (903, "w1 w2 " * 50000)], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score_documents(df.selectExpr("*", "1 as score"), model).collect()}
    right = [got[3 * i].score > got[3 * i + 1].score > got[3 * i + 2].score for i in range(40)]
    assert np.mean(right) > 0.9
    assert got[900].score == got[901].log_likelihood == 0 and got[902].n_words == 1 and got[903].n_words == 100000
    assert abs(got[0].log_likelihood - 60 * got[0].score) < 1e-6
    empty = df.limit(0)
    assert scoring.score_documents(empty, scoring.train(empty)).count() == 0


def test_scores_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(scoring, "KNOWN_WORDS", 45)
    rng = random.Random(5)
    texts = [" ".join(f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(1, 90))) for _ in range(30)]
    copies = {0: 1, 1: 2, 2: 5}  # times that a text occurs
    rows = [(i, t) for i, t in enumerate(texts) for _ in range(copies.get(i, 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model = scoring.train(docs)
    assert 0 < len(model.known) <= 45

    def expected(text):
        hashes = [int(scoring.wd.scan(pa.array([w]), scoring.wd.NOT_SPACE).hash[0]) for w in text.split()]
        known = model.known.tolist()
        at = [known.index(h) if h in known else len(known) for h in hashes]
        c = [scoring.CLASSES - 1, *(int(model.word_class[a]) for a in at), scoring.CLASSES - 1]
        own = [model.log_word[a] if a < len(known) else -scoring.BYTE_COST * len(w) for a, w in zip(at, text.split())]
        return sum(model.log_class[c[i], c[i + 2], c[i + 1]] + p for i, p in enumerate(own))

    got = scoring.score_documents(docs, model).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    for r in got:
        others = copies.get(r.doc_id, 1) - 1
        assert np.isclose(r.log_likelihood, expected(texts[r.doc_id]) * (1 - others / (others + scoring.RECALL)), rtol=1e-4)


def test_equal_passages_have_equal_phrases():
    rng = random.Random(6)
    passage = " ".join(f"w{rng.randrange(50)}" for _ in range(200))
    found = [set(scoring._phrases(scoring.wd.scan(pa.array([t]), scoring.wd.NOT_SPACE))[1].tolist()) for t in (passage, "a b c " + passage + " d")]
    assert len(found[0] & found[1]) > 0.8 * len(found[0])
