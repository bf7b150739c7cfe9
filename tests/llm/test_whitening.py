"""Eigenvectors and whitened vectors against numpy's own decomposition."""

import numpy as np
import pytest

from tickvault.llm.eigen import leading_eigenvectors
from tickvault.llm.whitening import whiten

RNG = np.random.default_rng(5)
SCHEMA = "vec_id long, embedding array<float>, whitened double, n string"


@pytest.mark.parametrize("matrix", [
    np.cov(RNG.standard_normal((40, 90))), np.eye(9) * 3, np.diag([5.0, 5, 5, 1, 2, 0, 0]), np.array([[4.0]]),
    np.array([[2.0, 1], [1, 2]]), np.zeros((5, 5)), np.outer(np.arange(6.0), np.arange(6.0))], ids=str.split("many equal tied one two zero flat"))
def test_leading_eigenvectors(matrix):
    k = min(8, len(matrix))
    values, vectors = leading_eigenvectors(matrix, k)
    size = np.abs(matrix).max() or 1
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)


def rows(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], 1.0, "x") for i, v in enumerate(vectors)]


def test_whitened_vectors(spark):
    vectors = RNG.standard_normal((300, 12)).astype(np.float32) * np.arange(1, 13, dtype=np.float32) / 12
    odd = [None, [], [None] * 12, [np.nan] + [0] * 11, [np.inf] + [0] * 11, [1.0, 2.0]]
    data = rows([*vectors, *odd, vectors[0], vectors[0]])
    got = whiten(spark.createDataFrame(data, SCHEMA).repartition(5), components=4).toPandas().sort_values("vec_id")
    units = np.floor(np.array([v for i, v, *_ in data if i < 300 or i >= 306], float) * 1024).astype(np.int64) + 100_000
    n, total = len(units), units.sum(axis=0)
    assert len(got) == n == 302 and (got.n == n).all()
    assert got.deviation.tolist() == ((n * units - total) ** 2).sum(axis=1).tolist()
    centred = units - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want, have = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]), np.stack(got.whitened)
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.explained.iloc[0], values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-9


def test_vectors_without_variance_and_no_vectors(spark):
    same = whiten(spark.createDataFrame(rows([[1.0, 2.0]] * 3), SCHEMA))
    assert [(list(r.whitened), r.deviation) for r in same.collect()] == [([], 0)] * 3
    line = whiten(spark.createDataFrame(rows([[1.0, 2.0], [3.0, 2.0]]), SCHEMA)).collect()
    assert sorted(round(r.whitened[0], 9) for r in line) == [-1.0, 1.0] and {len(r.whitened) for r in line} == {1}
    assert whiten(spark.createDataFrame(rows([None, []]), SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_entries(spark):
    got = whiten(spark.createDataFrame(rows([[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]]), SCHEMA)).collect()
    assert len(got) == 3 and all(np.isfinite(r.whitened).all() for r in got)
