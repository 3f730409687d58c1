"""Whitening against a full eigendecomposition and exact whole-number sums."""

import numpy as np
import pytest

from chatdigest.llm import whitening


def symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [5, 5, 5, 1, 0], [1, 1 - 1e-7, 1 - 2e-7, 0, 0], [0, 0, 0], [7],
                                    [1e6, 1, 1e-3, 1e-9, 0], list(range(1, 70))])
def test_leading_eigenvectors(values):
    matrix = symmetric(values)
    found, vectors = whitening.leading_eigenvectors(matrix, 16)
    expected = sorted((v for v in values if v > 1e-11 * sum(values)), reverse=True)[:16]
    assert found == pytest.approx(expected, abs=1e-12 * sum(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-13 * sum(values)


def test_pivots_count_eigenvalues_below_a_shift():
    matrix = symmetric([3.0, 2.0, 2.0, 1.0, -4.0])
    assert [whitening.negative_pivots(matrix - s * np.eye(5)) for s in (-5, 0, 1.5, 2.5, 4)] == [0, 1, 2, 4, 5]
    assert whitening.negative_pivots(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    assert whitening.negative_pivots(np.zeros((3, 3))) == 0


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    c = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    c[7] = c[8] = c[9]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, c[0].tolist()),
           (905, []), (906, c[1].tolist()[:3]), (907, [1e300] * 6)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(c)] + odd, "vec_id long, embedding array<double>")
    rows = whitening.whiten(table.withColumn("n", table.vec_id), components=4).toPandas()
    x = np.floor(64 * np.vstack([c, c[:1], np.zeros((1, 6)), [*c[1, :3], 0, 0, 0]])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 4 * len(x) and set(rows.n) == {n} and rows.identity_error.max() < 1e-10
    deviation = {i: int(((n * row - total) ** 2).sum()) for i, row in enumerate(x[:300])}
    assert {r.vec_id: r.deviation for r in rows[rows.vec_id < 300].itertuples()} == deviation
    for k in range(1, 5):
        part = rows[(rows.component == k) & (rows.vec_id < 300)].sort_values("vec_id")
        own = (x[:300] - total / n) @ directions[:, -k] / np.sqrt(values[-k])
        assert np.abs(part.whitened).to_numpy() == pytest.approx(np.abs(own), abs=1e-9)
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
