"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from lectern.llm import queries
from lectern.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten

SCHEMA = "vec_id long, embedding array<double>, id string, vector int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", k) for k, v in vectors], SCHEMA).repartition(3)


def test_whitened_vectors_are_those_of_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    matrix = (draw.normal(size=(700, 6)) * [1e3, 300, 100, 30, 10, 1]).round() @ np.linalg.qr(draw.normal(size=(6, 6)))[0] + 1e5
    matrix = np.hstack([matrix, matrix[:, :1] * 2, np.full((700, 1), 7.0)])  # a dependent and a constant dimension
    matrix[500:] = matrix[0]  # a common vector
    odd = [(1000, None), (1001, [None] + [1.0] * 7), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1004, [1.0]), (1005, []), (None, matrix[1].tolist())]
    vectors = usable_vectors(table(spark, [*enumerate(matrix.tolist()), *odd]), "vec_id", "embedding")
    fitted = fit_whitening(vectors)
    assert fitted.n == 701 and len(fitted.variances) == 6
    whole = np.vstack([matrix, matrix[1]])
    values, basis = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert np.allclose(fitted.variances, values[::-1][:6], rtol=1e-9)
    assert np.allclose(np.abs((fitted.components * basis.T[::-1][:6]).sum(1)), 1, atol=1e-9)
    assert fitted.total == pytest.approx(values.sum()) and identity_error(vectors, fitted) < 1e-8
    got = {r.id: r.whitened for r in whiten(vectors, fit_whitening(vectors, keep=3)).collect()}
    out = np.array([got[k] for k in range(700)])
    own = (matrix - whole.mean(0)) @ fitted.components[:3].T / np.sqrt(fitted.variances[:3])
    assert len(got) == 701 and np.allclose(out, own, atol=1e-8)


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0])], [(1, [3.0, 4.0]), (2, [3.0, 4.0])], [(1, None)]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    usable = usable_vectors(table(spark, vectors), "vec_id", "embedding")
    fitted = fit_whitening(usable)
    assert not len(fitted.variances) and identity_error(usable, fitted) == 0
    assert [r.whitened for r in whiten(usable, fitted).collect()] == [[]] * usable.count()


def test_grid_values_and_exact_deviations(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and all(map(np.isfinite, r.embedding))}
    grid = {k: [int(np.floor(1024 * c)) + 100_000 for c in v] for k, v in rows.items()}
    sums = [sum(column) for column in zip(*grid.values())]
    got = queries.whitened_vectors(spark, folder).toPandas()
    assert len(got) == 8 * len(rows) and sorted(got.component.unique()) == list(range(1, 9)) and (got.n == len(rows)).all()
    for key, deviation in got.groupby("vec_id")["deviation"].first().items():
        assert deviation == sum((len(rows) * x - s) ** 2 for x, s in zip(grid[key], sums))
    values, basis = np.linalg.eigh(np.cov(np.array(list(grid.values()), float).T, bias=True))
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:8] / values.sum(), rtol=1e-6)
    centred = np.array([grid[k] for k in sorted(grid)], float) - np.array(sums) / len(rows)
    for component, own in got.sort_values("vec_id").groupby("component"):
        plain = centred @ basis[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(plain - own.whitened).max(), np.abs(plain + own.whitened).max()) < 1e-6
    assert got.identity_error.max() < 1e-6
