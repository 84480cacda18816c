"""Whitening: eigenvectors, exact sums and odd vectors."""

import math

import numpy as np
import pytest

from sitewatch.llm.whitening import eigenvectors, fit_whitening, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 0.01, 40),
    np.r_[5, 5, 5, 3 + 1e-9, 3, 3 - 1e-9, 2 + 1e-13, 2, np.linspace(1, 0.1, 30), 0, 0],
    np.ones(10), np.zeros(4), np.array([2.0]),
])
def test_eigenvectors_of_apart_close_and_equal_values(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
    assert np.abs(x.T @ x - np.eye(n)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14


def test_close_values_keep_their_own_directions():
    # Single precision cannot tell these two directions apart.
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    a = (turn * np.array([4, 3 + 1e-8, 3, 2, 1, 0.5])) @ turn.T
    _, x = eigenvectors((a + a.T) / 2)
    assert np.abs(np.abs(turn.T @ x) - np.eye(6)).max() < 1e-7


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(4)
    v = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) * 50).astype(int) + 10_000_000
    rows = [(i, x.tolist(), "mine") for i, x in enumerate(v)] + [(i + 300, v[0].tolist(), "mine") for i in range(200)]
    odd = [(900, None, None), (901, [], None), (902, [1] * 3, None), (903, [None] * 8, None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, whitened string").repartition(5)
    model = fit_whitening(df, components=5)
    distinct = np.unique(v, axis=0)
    assert (model.n, model.sums) == (len(distinct), distinct.sum(0).tolist())
    assert model.identity_error < 1e-12
    out = {r.vec_id: r.whitened for r in whiten(df, model).collect()}
    assert all(out[i] is None for i in (900, 901, 902, 903)) and out[0] == out[350]
    d = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(d.T @ d / len(d))
    expected = (v - distinct.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([out[i] for i in range(300)])
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-8
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())


def test_real_numbers_and_vectors_without_spread(spark):
    flat = [(i, [float(i), 2.0 * i, 1.0]) for i in range(50)] + [(99, [math.nan, 0.0, 0.0]), (98, [math.inf, 0.0, 0.0])]
    df = spark.createDataFrame(flat, "vec_id long, embedding array<double>")
    model = fit_whitening(df)
    # All vectors lie on one line.
    assert len(model.explained) == 1 and model.explained[0] == pytest.approx(1)
    out = {r.vec_id: r.whitened for r in whiten(df, model).collect()}
    assert out[98] is None and out[99] is None
    assert abs(out[0][0]) == pytest.approx(24.5 / np.std(np.arange(50)))
    assert fit_whitening(df.where("vec_id = 1")) is None
    assert fit_whitening(df.where("false")) is None
