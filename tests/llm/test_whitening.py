"""Eigenvalues against numpy's, and whitened rows against exact sums and a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from scorebook.llm import whitening


@pytest.mark.parametrize("spectrum", [np.arange(1, 21.0), [5, 5, 5, 2, 2, 1, 1e-3, 0, 0, 0], 2.0 ** -np.arange(30), np.append(1 + 1e-9 * np.arange(6), 0.5), [0.0] * 4, [3.0]])
def test_leading_eigenvalues(spectrum):
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(len(spectrum), len(spectrum))))
    matrix = turn * spectrum @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = np.linalg.eigvalsh(matrix)
    for shift in (*rng.uniform(-1, 6, 20), 0.3):
        assert whitening.count_above(matrix, shift) == (expected > shift).sum()
    values, vectors = whitening.leading(matrix, 16)
    assert len(values) == min(16, sum(np.array(spectrum) > 1e-12 * sum(spectrum)))
    assert np.allclose(values, expected[::-1][: len(values)], rtol=0, atol=1e-12 * max(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) <= 1e-11 * max(1, *spectrum)


def test_rows_against_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    clean = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) / 5).astype(np.float32).astype(float).tolist()
    rows = [(i, v, "x") for i, v in enumerate([*clean, clean[7], clean[7]])]
    odd = [None, [], [1.0, 2.0], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    table = spark.createDataFrame([*rows, *((1000 + i, v, "x") for i, v in enumerate(odd))], "vec_id long, embedding array<float>, n string")
    found = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 302 * 16 and set(found.vec_id) == set(range(302))

    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, _ in rows]
    distinct = np.array(sorted({tuple(v) for v in x}))
    n, sums = len(distinct), [sum(map(int, c)) for c in distinct.T]
    centred = distinct - distinct.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    plain = (np.array(x) - distinct.mean(0)) @ vectors / np.sqrt(values)
    got = found.whitened.to_numpy().reshape(302, 16)
    assert np.allclose(got * np.sign(got[0]), plain * np.sign(plain[0]), atol=1e-7)
    assert found.deviation[::16].tolist() == [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in x]
    assert (found.n == n).all() and found.identity_error.max() < 1e-9 and found.identity_error.nunique() == 1
    assert np.allclose(found.explained[:16], values / np.trace(centred.T @ centred / n))


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def test_deviation_beyond_a_long_is_null():
    known = whitening.Whitening(10**6, np.array([0]), np.ones(1), np.eye(1), 1.0)
    assert known.deviations(np.array([[3], [10**6]])) == [9 * 10**12, None]
