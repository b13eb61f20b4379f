"""Whitening against an eigendecomposition of the same covariance, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from rxlens.llm import whitening


@pytest.mark.parametrize("shape", [(1, 1), (5, 5), (6, 3), (33, 33), (40, 12)])
def test_factor_and_rotation_give_eigenvalues_and_vectors(shape):
    half = np.random.default_rng(shape[0]).normal(size=shape) * 10.0 ** np.linspace(0, 4, shape[1])
    matrix = half @ half.T
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == shape and np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-12 * np.trace(matrix))
    columns = whitening.orthogonal_columns(factor)
    values = np.sort((columns**2).sum(axis=0))[::-1]
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: shape[1]], rtol=1e-9, atol=1e-12 * values[0])
    units = columns / np.sqrt((columns**2).sum(axis=0))
    assert np.allclose(units.T @ units, np.eye(shape[1]), atol=1e-10)


def expected(rows):
    x = {i: tuple(math.floor(256 * float(np.float32(c))) for c in v) for i, v in rows}
    fit = np.array(sorted(set(x.values())), object)
    sums = fit.sum(axis=0)
    centred = (fit - np.array([s / len(fit) for s in sums])).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, len(fit), sums, values[::-1], vectors[:, ::-1]


def test_whitened_rows_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 7)) * [9, 5, 3, 2, 1, 0.5, 0.1] + 40)]
    rows += [(300 + i, rows[0][1]) for i in range(200)]  # copies must not pull the directions
    odd = [(900, None), (901, [1.0] * 6 + [None]), (902, [math.nan] * 7), (903, [math.inf] * 7), (904, [1.0]), (905, [])]
    frame = spark.createDataFrame([(i, v, 1.5) for i, v in rows + odd], "vec_id long, embedding array<float>, n double").repartition(5)
    found = whitening.whiten_embeddings(frame).collect()
    x, n, sums, values, vectors = expected(rows)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in range(500) for k in (1, 2, 3, 4)]
    sign = {}
    for r in found:
        e, v = values[r.component - 1], vectors[:, r.component - 1]
        assert r.n == n == 300 and abs(r.explained / (e / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        want = float((np.array(x[r.vec_id]) - sums.astype(float) / n) @ v / math.sqrt(e))
        if abs(want) > 1e-6:
            sign.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(r.whitened * sign.get(r.component, 1) - want) < 1e-8


def test_few_dimensions_and_no_variance(spark):
    schema = "vec_id long, embedding array<double>"
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)
    assert {r.component for r in whitening.whiten_embeddings(line).collect()} == {1}
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)
    assert whitening.whiten_embeddings(same).count() == 0
    assert whitening.whiten_embeddings(same.limit(0)).count() == 0


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(10**6, np.array([3, 4]), np.eye(2), np.ones(2), 2.0)
    assert model.deviations(np.array([[1, 1], [10**9, 0], [2000, 0]])) == [(10**6 - 3) ** 2 + (10**6 - 4) ** 2, None, (2 * 10**9 - 3) ** 2 + 16]
