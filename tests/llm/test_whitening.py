"""Whitening against the eigenvectors of the covariance, and on odd vectors."""

import numpy as np
import pytest

from pulsewire.llm.whitening import Whitening, singular_directions

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(vectors):
    """Eigenvalues and vectors of the covariance of the whole numbers, by falling eigenvalue."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("width, components", [(5, 32), (48, 32), (48, 4)])
def test_matches_eigenvectors(spark, width, components):
    vectors = np.random.default_rng(width).normal(size=(700, width)) @ np.diag(np.linspace(0.2, 2, width)) + 3
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    rows += [(10_000, None, "a"), (10_001, [1.0] * (width - 1) + [None], "a"), (None, vectors[0].tolist(), "id"),
             (10_002, [float("nan")] * width, "a"), (10_003, [float("inf")] * width, "a"), (10_004, [1.0], "a"),
             (5, vectors[5].tolist(), "again"), (10_005, [], "a"), (10_006, [1e30] * width, "a")]
    x, centred, values, directions = expected([*vectors, vectors[0], vectors[5]])
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = Whitening(df, components=components).transform(df).toPandas()
    k, n = min(width, components), len(x)
    assert len(got) == n * k and set(got.n) == {n} and got.identity_error.max() < 1e-9
    own = got[got.vec_id < 700].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    whitened = own.whitened.to_numpy().reshape(700, k)
    want = centred[:700] @ directions[:, :k] / np.sqrt(values[:k])
    signs = np.sign((whitened * want).sum(0))
    assert np.abs(whitened * signs - want).max() < 1e-7
    assert np.allclose(own.explained[:k], values[:k] / values.sum(), rtol=1e-10)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x[:700]]
    assert own.deviation[::k].tolist() == exact


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_equal_singular_values_are_all_found(seed):
    """A random start meets only one direction of each group of equal values."""
    random = np.random.default_rng(2)
    turn, _ = np.linalg.qr(random.normal(size=(150, 150)))
    left, _ = np.linalg.qr(random.normal(size=(300, 150)))
    values = np.sort(np.append([9, 9, 9, 7, 7, 5], 4 * 0.7 ** np.arange(144)))[::-1]
    matrix = left * values @ turn.T
    passes = []

    def multiply(q):
        passes.append(q)
        u = matrix @ q
        return np.linalg.norm(u), matrix.T @ u

    got, directions = singular_directions(multiply, 150, 6, seed)
    assert np.allclose(got, values[:6], rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(6), atol=1e-12)
    assert len(passes) < 120


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, [None, 1.0], "")]])
def test_nothing_to_whiten(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert Whitening(df).transform(df).collect() == []


def test_directions_without_variance_are_left_out(spark):
    df = spark.createDataFrame([(k, [float(k), 2.0 * k, 1.0], "") for k in range(20)], SCHEMA)
    got = Whitening(df).transform(df).toPandas()
    assert set(got.component) == {1} and abs(got.explained[0] - 1) < 1e-12
