"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from navpanel.llm.whitening import count_above, fit_whitening, identity_error, leading_components, tridiagonal, whiten

CHANCE = np.random.default_rng(4)


def _covariances():
    full = CHANCE.standard_normal((90, 30))
    mixed = np.linalg.qr(CHANCE.standard_normal((20, 20)))[0]
    yield np.cov(full.T, bias=True)
    yield np.cov(full[:4].T, bias=True)  # of rank 3
    yield np.eye(20) * 3
    yield np.diag(np.arange(20) // 2 + 1.0)
    yield (mixed * np.exp(-np.arange(20))) @ mixed.T
    yield np.zeros((3, 3))
    yield np.array([[5.0]])


@pytest.mark.parametrize("covariance", list(_covariances()))
def test_components_equal_those_of_a_dense_solver(covariance):
    values, vectors = leading_components(covariance, 8)
    expected = np.linalg.eigvalsh(covariance)[::-1]
    expected = expected[expected > 1e-11 * max(expected[0], 1e-300)][:8]
    assert np.allclose(values, expected, rtol=1e-9)
    assert np.allclose(covariance @ vectors, vectors * values, atol=1e-12 * max(expected, default=1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_inertia_counts_eigenvalues():
    matrix = np.cov(CHANCE.standard_normal((40, 12)).T)
    values = np.linalg.eigvalsh(matrix)
    for shift in (*(values - 1e-9), *(values + 1e-9), -1, 9):
        assert count_above(*tridiagonal(matrix), shift) == (values > shift).sum()


def test_whitened_rows(spark):
    vectors = CHANCE.standard_normal((200, 6)).cumsum(axis=1).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), 1)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, x int").repartition(3)
    fitted = fit_whitening(table, 4)
    whitened = whiten(table, fitted)
    assert identity_error(whitened, fitted) < 1e-10

    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = sorted(whitened.collect())
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    assert [r["vec_id"] for r in found] == [rows[i][0] for i in order]
    assert [int(r["deviation"]) for r in found] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)[order].tolist()
    assert np.allclose(np.abs([r["whitened"] for r in found]), np.abs(expected[order]), atol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())


def test_tables_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        fitted = fit_whitening(table)
        assert fitted.directions.shape[1] == 0
        assert [r["whitened"] for r in whiten(table, fitted).collect()] == [[]] * len(rows)
        assert identity_error(whiten(table, fitted), fitted) == 0
