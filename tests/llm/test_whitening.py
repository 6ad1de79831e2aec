"""Whitening against numpy's eigenvalues, on small made-up vectors."""

import numpy as np
import pytest

from courtside.llm.whitening import count_above, fit_whitening, leading_eigenpairs, whiten, whitening_error

VECTORS = "vec_id long, embedding array<float>, deviation string"


def test_counts_and_pairs_match_a_direct_solver():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(9, 9)))[0]
    for values in ([5, 5, 5, 2, 2, 1, 0.5, 0, 0], [3, 3 + 1e-9, 3 - 1e-9, 1, 1e-3, 1e-6, 0, 0, 0], [4, 1, 1, 1, 1, 1, 1, 1, 1]):
        matrix = turn @ np.diag(np.array(values, float)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert [count_above(matrix, s) for s in (-1, 0.7, 2.5, 9)] == [sum(v > s for v in values) for s in (-1, 0.7, 2.5, 9)]
        found, vectors = leading_eigenpairs(matrix, 32)
        assert np.allclose(found, sorted((v for v in values if v), reverse=True), atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert leading_eigenpairs(np.zeros((3, 3)), 5)[0].size == 0


def test_rows_are_whitened_whatever_lies_between_them(spark):
    draw = np.random.default_rng(4)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    odd = [(None, None, "x"), (1, [], "x"), (2, [1.0, None] + [0.0] * 4, "x"), (3, [float("nan")] * 6, "x"), (4, [float("inf")] * 6, "x"), (5, [1.0, 2.0], "x"), (6, [1e30] * 6, "x")]
    rows = [(k + 10 if k else None, [float(c) for c in v], "x") for k, v in enumerate(good)]
    # One vector stands three times, once with an id of its own.
    rows += [rows[7], (9, rows[7][1], "x")]
    df = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    fit = fit_whitening(df, 4)
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == len(rows) and np.allclose(fit.values, values[::-1][:4], rtol=1e-12)
    found = whiten(df, fit).collect()
    assert len(found) == len(rows) and whitening_error(df, fit) < 1e-10
    expected = {k: ((len(x) * v - x.sum(0)) ** 2).sum() for (k, _, _), v in zip(rows, x, strict=True)}
    assert all(r.deviation == expected[r.vec_id] for r in found)
    straight = {k: np.abs((v - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])) for (k, _, _), v in zip(rows, x, strict=True)}
    assert all(np.allclose(np.abs(r.whitened), straight[r.vec_id], atol=1e-9) for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [0.5, 0.5], "x"), (2, [0.5, 0.5], "x")]])
def test_tables_without_variance_have_no_components(spark, rows):
    df = spark.createDataFrame(rows, VECTORS)
    fit = fit_whitening(df)
    assert len(fit.values) == 0 and whitening_error(df, fit) == 0
    assert all(r.whitened == [] and r.deviation == 0 for r in whiten(df, fit).collect())
