"""Lattice hashing against all pairs of vectors."""

import itertools

import numpy as np
import pytest

from tillhouse.llm import lattice


def test_decoding_finds_the_nearest_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 8))
    near, other = lattice.decode_e8(x)
    for p in (near, other):
        assert (p.sum(1) % 4 == 0).all() and ((p % 2).sum(1) % 8 == 0).all()
    roots = [v for v in itertools.product((-2, 0, 2), repeat=8) if sum(map(abs, v)) == 4]
    roots += [v for v in itertools.product((-1, 1), repeat=8) if sum(v) % 4 == 0]
    distance = lambda p: ((2 * x - p) ** 2).sum(1)
    assert len(roots) == 240 and all((distance(near) <= distance(near + np.array(r)) + 1e-9).all() for r in roots)


@pytest.mark.parametrize("block", [2048, 9])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(80, 32))
    noisy = lambda v, n, s: v + s * rng.normal(size=(n, 32))
    v = np.concatenate([base, noisy(base[0], 40, 0.1), noisy(base[1], 3, 0.12), np.repeat(base[2:3], 6, 0), noisy(base[3:20], 17, 0.15), 2 * base[5:6]])
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v.astype(np.float32)[rng.permutation(len(v))])]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [1.0] * 7]
    df = spark.createDataFrame(rows + [(1000 + i, x, 0) for i, x in enumerate(odd)], "vec_id long, embedding array<float>, weight int")
    got = {r.vec_id: r for r in lattice.vector_links(df).collect()}
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    top = np.arange(len(x))
    for _ in range(len(x)):
        top = np.where(near, top[None, :], len(x)).min(1)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == top.tolist()
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert lattice.vector_links(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 300])
def test_pairs_between_many_unrelated_vectors_of_a_cell(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", block)
    rng = np.random.default_rng(7)
    topic = rng.normal(size=384)
    first = topic + 0.4 * rng.normal(size=(400, 384))
    v = np.concatenate([first, first + 0.08 * rng.normal(size=first.shape)])
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.vector_links(df).collect()}
    assert got == {i: (1, i % 400) for i in range(800)}
