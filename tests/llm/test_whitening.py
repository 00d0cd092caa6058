"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from cardflow.llm.whitening import eigenvalues_above, leading_eigenpairs, whitened_components

VECTORS = "vec_id long, embedding array<float>, x string, component int"


@pytest.mark.parametrize("spectrum", [[9, 5, 2, 1, 0.5], [3, 3, 3, 1, 1], [7, 7 - 1e-9, 1, 1e-7, 0], [4, 0, 0, 0, 0], [1, 1, 1, 1, 1], [0] * 5])
def test_eigenpairs(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 4)
    positive = [v for v in spectrum if v > 0][:4]
    assert np.allclose(values, positive, rtol=1e-6, atol=1e-14) and vectors.shape == (5, len(positive))
    assert np.allclose(vectors.T @ vectors, np.eye(len(positive)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert eigenvalues_above(matrix, 2.5) == sum(v > 2.5 for v in spectrum)


def test_counts_without_a_pivot_on_the_diagonal():
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_values_equal_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "a", 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), "copy", 0) for i in range(200)]
    rows += [(1, None, "", 0), (2, [], "", 0), (3, [1.0, None], "", 0), (4, [float("nan")] * 6, "", 0), (5, [float("-inf")] * 6, "", 0), (None, [1.0, -0.5], "short", 0)]
    found = whitened_components(spark.createDataFrame(rows, VECTORS)).collect()
    x = np.floor(vectors.astype(float) * 256)
    fit = np.vstack([np.unique(x, axis=0), np.zeros(6), [256, -128, 0, 0, 0, 0]])
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * (300 + 200 + 2) and {r.n for r in found} == {len(fit)}
    for c in range(1, 5):
        got = {r.vec_id: r for r in found if r.component == c and r.vec_id is not None and (r.vec_id != 2 or r.deviation)}
        want = (x - fit.mean(axis=0)) @ axes[:, -c] / values[-c] ** 0.5
        mine = np.array([got[i].whitened for i in range(3, 300)])
        assert min(np.abs(mine - want[3:]).max(), np.abs(mine + want[3:]).max()) < 1e-9
        assert got[7].explained == pytest.approx(values[-c] / values.sum()) and got[7].identity_error < 1e-12
        assert got[7].deviation == int(((len(fit) * x[7] - fit.sum(axis=0)) ** 2).sum())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "", 0)] * 3, [(1, None, "", 0)], [(1, [], "", 0)]])
def test_nothing_to_whiten(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, VECTORS)).count() == 0
