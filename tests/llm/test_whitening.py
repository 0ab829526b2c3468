"""Whitened vectors against NumPy's full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from beamline.llm import whitening


def counted(x: np.ndarray):
    """A product with the matrix ``x`` that notes how often it is used."""
    calls = []

    def product(directions: np.ndarray) -> np.ndarray:
        calls.append(directions.shape[1])
        return x @ directions

    return product, calls


@pytest.mark.parametrize("size, count", [(1, 1), (5, 5), (40, 3), (200, 8)])
def test_leading_eigenpairs(size, count):
    base = np.random.default_rng(size).normal(size=(3 * size + 1, size))
    matrix = base.T @ base
    product, _ = counted(matrix)
    values, vectors = whitening.leading_eigenpairs(product, size, count)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * values[0]


def test_equal_eigenvalues():
    values, vectors = whitening.leading_eigenpairs(counted(np.diag([5.0, 5, 5, 2, 2, 1, *[0.5] * 30]))[0], 36, 4)
    np.testing.assert_allclose(values, [5, 5, 5, 2], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_minres_solves_each_column():
    rng = np.random.default_rng(1)
    base, right = rng.normal(size=(12, 12)), rng.normal(size=(12, 3))
    matrix = base + base.T
    found = whitening.minres(lambda x: matrix @ x, right, least=1e-13, steps=40)
    np.testing.assert_allclose(matrix @ found, right, atol=1e-8)


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5] + 3).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], vectors[0]]
    rows = [(None if i == 3 else i, v, "clash") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    found = {r.vec_id: r for r in whitening.whiten(table, 4).collect()}
    assert set(found) == {None, *range(400), 406} - {3}

    x = np.floor(1024 * np.array([*vectors, vectors[0]])).astype(np.int64) + 100_000
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    expected = apart / n @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    order = [*(None if i == 3 else i for i in range(400)), 406]
    own = np.array([found[i].whitened for i in order])
    np.testing.assert_allclose(own * np.sign(own[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert [int(found[i].deviation) for i in order] == (apart**2).sum(axis=1).tolist()
    assert {r.n for r in found.values()} == {n} and found[0].identity_error < 1e-12
    np.testing.assert_allclose(found[0].explained, values[::-1][:4] / values.sum(), rtol=1e-12)


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert [(r.whitened, r.deviation, r.identity_error) for r in whitening.whiten(same).collect()] == [([], 0, 0.0)] * 5
    assert whitening.whiten(same.where("false")).count() == 0
    line = same.selectExpr("vec_id", "array(double(vec_id), 2 * double(vec_id)) embedding")
    assert {len(r.whitened) for r in whitening.whiten(line).collect()} == {1}
