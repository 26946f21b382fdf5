"""Whitening against numpy's eigenvalues and the identity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from taquilla.llm.whitening import count_above, fit_whitening, identity_error, is_whole, leading_eigenpairs, tridiagonal, whiten


def symmetric(values, seed=0):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize("values", [
    [9, 5, 4, 1, 0.5], [3, 3, 3, 1, 1], [1e6, 1e6 - 1e-3, 2, 1, 1e-3], [7, 0, 0, 0], [2], [5, 5 - 1e-9, 5 - 2e-9, 1],
    list(np.geomspace(1, 1e-5, 64)), [1.0] * 40,
])
def test_eigenpairs_equal_numpy(values):
    matrix = symmetric(values)
    found, vectors = leading_eigenpairs(matrix, 32)
    wanted = np.sort([v for v in values if v > 0])[::-1][:32]
    np.testing.assert_allclose(found, wanted, rtol=1e-9, atol=1e-12 * max(values))
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
    np.testing.assert_allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-11 * max(values))


def test_counts_follow_inertia():
    values = [4.0, 3.0, 3.0, -1.0]
    parts = tridiagonal(symmetric(values, 5))
    for shift in (-2, 0, 2.9, 3.1, 3.9, 4.1):
        assert count_above(shift, *parts) == sum(v > shift for v in values)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    mixed = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 8)) + 1000
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(mixed)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0] * 7 + [None], "x"), (903, [1.0] * 7 + [float("nan")], "x"), (904, [1.0] * 7 + [float("-inf")], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    whole = table.where(is_whole("embedding"))
    fitted = fit_whitening(whole, 32)
    assert fitted.n == 400 and len(fitted.eigenvalues) == 6  # the vectors vary in six directions
    white = np.array([r[0] for r in whiten(whole, fitted).select("whitened").collect()])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-8)
    assert identity_error(whole, fitted) < 1e-8
    assert fit_whitening(whole.limit(0)) is None
    same = spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], "vec_id long, embedding array<int>")
    constant = fit_whitening(same)
    assert constant.sums == [4, 6] and not len(constant.eigenvalues)
    assert whiten(same, constant).select(F.size("whitened")).first()[0] == 0
