"""Spectrum slicing and whitening against a full eigendecomposition."""

import math

import numpy as np
import pytest

from tessera.llm import whitening


def _covariance(values, seed=0):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return axes * values @ axes.T


@pytest.mark.parametrize("values", [
    [9, 7, 4, 2, 1, 0.5], [5, 5 - 1e-6, 5 - 2e-6, 1, 1], [1e9, 1, 1e-3, 0], [3, 3, 3, 2], [1] * 6, [2], [1e-12, 1e-13, 0],
    list(np.random.default_rng(1).gamma(1, size=64))])
def test_components_are_the_leading_eigenvectors(values):
    matrix = _covariance(np.array(values, float), len(values))
    found, vectors = whitening.leading_components(matrix, 4)
    expected = sorted((value for value in values if value > 1e-12 * sum(values)), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=1e-6, atol=1e-14 * max(values)) and len(found) == len(expected)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))
    for shift in (min(values) - 1, *np.linspace(0.1, 1.1, 5) * max(values)):
        assert whitening.eigenvalues_above(matrix, shift) == sum(value > shift for value in values) or min(
            abs(value - shift) for value in values) < 1e-9 * max(values)


def _rows():
    rng = np.random.default_rng(2)
    data = rng.normal(size=(700, 9)) * np.array([5, 3, 2, 1.5, 1, 1, 0.5, 0.2, 0.1]) @ np.linalg.qr(rng.normal(size=(9, 9)))[0]
    rows = [(k, row, "x") for k, row in enumerate(data.tolist())]
    rows += [(1000 + k, data[3].tolist(), None) for k in range(900)]  # one vector far more often than all others
    odd = [None, [], [None] + [0.0] * 8, [math.nan] + [1.0] * 8, [math.inf] * 9]
    return rows + [(5000 + k, value, "x") for k, value in enumerate(odd)]


def test_whitened_vectors(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, x string").repartition(7)
    found = whitening.whiten_embeddings(docs).collect()
    x = {k: [math.floor(256 * c) for c in value] for k, value, _ in rows if k < 5000}
    fit = np.array(sorted({tuple(value) for value in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    assert len(found) == 4 * len(x)
    signs = {}
    for row in found:
        value, axis = values[-row.component], axes[:, -row.component]
        expected = (np.array(x[row.vec_id]) - sums / n) @ axis / math.sqrt(value)
        sign = signs.setdefault(row.component, math.copysign(1, row.whitened * expected))
        assert abs(row.whitened * sign - expected) < 1e-9 and abs(row.explained - value / values.sum()) < 1e-12
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum((n * c - int(s)) ** 2 for c, s in zip(x[row.vec_id], sums))


def test_deviations_stay_exact_beyond_64_bits():
    model = whitening.Whitening(10 ** 10, (3, -10 ** 15), np.ones(1), np.eye(2)[:1], 1.0)
    assert model.deviations(np.array([[10 ** 6, 7]])) == [(10 ** 16 - 3) ** 2 + (7 * 10 ** 10 + 10 ** 15) ** 2]


def test_vectors_without_variance_and_none(spark):
    of = lambda *values: spark.createDataFrame([(k, v) for k, v in enumerate(values)], "vec_id bigint, embedding array<float>")
    assert whitening.whiten_embeddings(of()).count() == 0
    assert whitening.whiten_embeddings(of([1.0, 2.0], [1.0, 2.0])).count() == 0
    line = whitening.whiten_embeddings(of([1.0, 2.0], [2.0, 4.0], [3.0, 6.0])).collect()
    assert {row.component for row in line} == {1} and abs(line[0].explained - 1) < 1e-12
    with pytest.raises(ValueError):
        whitening.whiten_embeddings(of([1.0, 2.0], [1.0])).count()
