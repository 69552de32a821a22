"""Whitened embeddings against a direct eigendecomposition."""

import numpy as np
import pytest

from learnlog.llm.whitening import below, fit, intervals, largest, whiten


def symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (turn * np.asarray(values, float)) @ turn.T


@pytest.mark.parametrize("values", [
    np.arange(1, 41), np.geomspace(1e-6, 1e6, 50), [5.0] * 12 + [1.0] * 20, [3.0, 3.0 + 1e-9, 2.0, 0.0, 0.0], [7.0], np.r_[np.ones(30), 1 + 1e-5 * np.arange(10)],
])
def test_eigenvectors(values):
    matrix = symmetric(values)
    found, axes = largest(matrix, 32)
    expected = np.sort([v for v in np.asarray(values, float) if v > 1e-12 * max(values)])[::-1][:32]
    np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-12 * max(values))
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11 * max(values)


def test_counts_by_pivots():
    matrix = symmetric(np.arange(20))
    assert [below(matrix, b) for b in (-1, 0.5, 7.5, 100)] == [0, 1, 8, 20]
    assert sum(n for *_, n in intervals(matrix, 6)) >= 6


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, whitened string")


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((200, 5)) @ draw.standard_normal((5, 5)) * 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [])]
    table = vectors(spark, rows + odd + rows[:3]).repartition(4)
    found = whiten(table, fit(table)).toPandas().sort_values(["vec_id", "component"], kind="stable")
    assert len(found) == 203 * 5 and found.identity_error.max() < 1e-9 and (found.n == 203).all()

    grid = np.floor(64 * x.astype(np.float32).astype(float)).astype(int) + 1_000_000
    full = np.vstack([grid, grid[:3]])
    values, axes = np.linalg.eigh(np.cov(full.T, bias=True))
    expected = (grid[3:] - full.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = found[found.vec_id > 2].whitened.to_numpy().reshape(-1, 5)
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    deviation = ((203 * grid[3:] - full.sum(axis=0)) ** 2).sum(axis=1)
    assert (found[found.vec_id > 2].deviation.to_numpy()[::5] == deviation).all()
    np.testing.assert_allclose(found.explained.to_numpy()[-5:], values[::-1] / values.sum(), rtol=1e-9)


def test_without_variance_or_rows(spark):
    same = vectors(spark, [(i, [1.0, 2.0]) for i in range(4)])
    assert whiten(same, fit(same)).count() == 0
    none = vectors(spark, [(1, None)])
    assert fit(none) is None and whiten(none, None).count() == 0
    line = vectors(spark, [(i, [float(i), 1.0]) for i in range(4)])
    assert whiten(line, fit(line)).count() == 4
