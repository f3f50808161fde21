"""Whitened components against numpy's covariance and eigenvectors."""

import math

import numpy as np
import pytest

from tessera.llm import whitening


def _vectors(dims=6, rows=300):
    rng = np.random.default_rng(3)
    return (rng.normal(size=(rows, dims)) @ rng.normal(size=(dims, dims)) + rng.normal(size=dims) * 3).astype(float).tolist()


def test_components_equal_numpy(spark):
    vectors = _vectors()
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:40])]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (903, [math.nan] * 6, ""), (904, [math.inf] + [0.0] * 5, ""), (905, [1.0], "")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")).collect()
    x = np.array([[math.floor(256 * c) for c in v] for _, v, _ in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    assert all(int(r.deviation) == int(((n * x[r.vec_id] - sums) ** 2).sum()) for r in got)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    for k in range(1, 5):
        found = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id) if r.component == k])
        want = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        assert min(abs(found - want).max(), abs(found + want).max()) < 1e-9
        assert [r.explained for r in got if r.component == k] == pytest.approx([values[-k] / values.sum()] * len(rows))


def test_covariance_is_exact_far_from_zero():
    x = np.array([[10**9 + a, 3 * 10**8 - a, 7] for a in (0, 1, 5, 9)])
    rest = x - x.sum(axis=0) // 4
    squares = whitening._squares(whitening._exact(rest))
    assert squares.tolist() == [int(((rest[:, i] + (rest[:, j] if i != j else 0)) ** 2).sum()) for i in range(3) for j in range(i, 3)]


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(i, [0.5, 1.0]) for i in range(3)], "vec_id long, embedding array<float>")
    rows = whitening.whiten(same).collect()
    assert len(rows) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(1, 0, None, None, None)}
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<float>")
    by = {(r.vec_id, r.component): r for r in whitening.whiten(line).collect()}
    assert by[4, 1].explained == pytest.approx(1) and by[4, 2].whitened is None and by[4, 1].identity_error < 1e-9
    assert whitening.whiten(same.where("false")).collect() == []
