"""Eigenvectors and whitening against numpy, on numbers made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from fanin.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("n", [1, 2, 3, 32, 120])
@pytest.mark.parametrize("kind", ["spread", "equal", "close", "low rank", "steep"])
def test_leading_eigenvectors(n, kind):
    rng = np.random.default_rng(n)
    q, _ = np.linalg.qr(rng.standard_normal((n, n)))
    values = np.abs(rng.standard_normal(n)) * 100
    if kind == "equal":
        values[: n // 2] = 300
    elif kind == "close":
        values[:8] = 300 + np.arange(min(n, 8)) * 1e-9
    elif kind == "low rank":
        values[max(1, n // 8) :] = 0
    elif kind == "steep":
        values = 10.0 ** -np.arange(n)
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.leading(matrix, 16)
    want = np.sort(values)[::-1][:16]
    want = want[want > n * eigen.EPS * want[0]]
    assert len(found) == len(want)
    assert np.abs(found - want).max() <= 1e-13 * want[0]
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() <= 1e-13


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((600, 24)) @ rng.standard_normal((24, 24)) * 0.3).astype(np.float32)
    vectors[400:] = vectors[0]  # many copies count once
    odd = [None, [], [None] * 24, [float("nan")] + [0.0] * 23, [float("inf")] + [0.0] * 23, [1e30] + [0.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(1_000 + i, v, None) for i, v in enumerate(odd)], SCHEMA).repartition(7)
    result, model = whitening.whiten(table)
    assert result.columns == ["vec_id", "deviation", "whitened"]
    found = {r.vec_id: r for r in result.collect()}
    assert set(found) == set(range(600))

    grid = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    assert model.n == n
    apart = n * grid.astype(object) - total
    assert [found[i].deviation for i in range(600)] == [int(x) for x in (apart * apart).sum(axis=1)]
    centred = (n * distinct - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = (n * grid - total) / n @ axes / np.sqrt(values)
    got = np.array([found[i].whitened for i in range(600)])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / n), rtol=1e-12)
    assert model.identity_error < 1e-10


def test_too_few_vectors(spark):
    nothing, model = whitening.whiten(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert model is None and nothing.count() == 0
    same, model = whitening.whiten(spark.createDataFrame([(i, [0.5, 1.5], "x") for i in range(3)], SCHEMA))
    assert model.n == 1 and [(r.deviation, r.whitened) for r in same.collect()] == [(0, [])] * 3


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(1 << 31, np.array([0, 0]), np.array([5, -7]), np.zeros((2, 0)), np.zeros(0))
    near, far = model.deviations(np.array([[0, 1], [1 << 30, 3]]))
    assert near == 25 + ((1 << 31) + 7) ** 2 and far is None
