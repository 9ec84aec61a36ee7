"""Near vectors against comparing every pair."""

import numpy as np
import pytest

from pulsewire.llm import near_vectors as module


def brute_force(rows):
    group, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    good = [(i, np.array(v, float), label) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    for k, (i, v, x) in enumerate(good):
        for j, w, y in good[:k]:
            if x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i] += 1
                links[j] += 1
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {(i, links[i], top(i), top(i) == i) for i in group}


@pytest.mark.parametrize("block", [2000, 20])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng, rows = np.random.default_rng(4), []
    for label in [0, 1, 1, 1, None]:
        for centre in rng.normal(size=(12, 8)):
            for spread in [0.0, 0.05, 0.1, 0.3] * 3:
                rows.append(((centre + rng.normal(size=8) * spread).round(6).tolist(), label))
    inf, nan = float("inf"), float("nan")
    rows += [(v, 1) for v in [None, [], [0.0] * 8, [1.0, None], [nan] * 8, [inf] + [1.0] * 7, [1.0] * 3, [2.0] * 3, [1e200] * 8]]
    rows = [(7 * k + 2, v, label) for k, (v, label) in enumerate(rows)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    assert {tuple(r) for r in module.near_vectors(df).collect()} == brute_force(rows)


def test_walk_skips_no_link_and_most_pairs():
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(40, 12)), 30, axis=0) + rng.normal(size=(1200, 12)) * 0.08
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    a, b = module._pairs_within(vectors, 0.98)
    want = np.argwhere(np.triu(vectors @ vectors.T >= 0.98, 1))
    assert sorted(map(tuple, np.sort(np.stack([a, b], 1), axis=1).tolist())) == sorted(map(tuple, want.tolist()))
    tree = module.CoverTree(vectors, 40)
    leaf, gap = tree.nearest(vectors)
    reach = np.array([gap[leaf == k].max() for k in range(40)])
    assert len(tree.close_leaves(reach, module.chord(0.98))) < 400  # of 820 pairs of leaves


def test_clusters_spread_over_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 10)
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(6, 16)), 80, axis=0) + rng.normal(size=(480, 16)) * 0.12
    rows = [(k, v.tolist(), 1) for k, v in enumerate(rng.permutation(vectors))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {tuple(r) for r in module.near_vectors(df).collect()} == brute_force(rows)


def test_empty_table(spark):
    assert module.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
