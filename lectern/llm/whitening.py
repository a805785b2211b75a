"""Whitening of vectors by a shifted Cholesky QR factorisation.

The centred vectors are the rows of a tall matrix A that never leaves the tasks.  Each pass adds up
the small matrix of products between its columns (the Gram matrix), factors that on the driver, and
the next pass reads the rows through the triangular solves of all factors so far, which brings their
columns ever closer to orthonormal.  The factors multiply up to R with A = QR, so the singular
values and right singular vectors of R are those of A, without squaring its condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3  # the first with a shift; three suffice up to the limits of double precision
NOTHING = 1e-12  # a deviation so many times smaller than the largest one is rounding
CELLS = 1 << 20  # numbers that a task works on at once


class Whitening(NamedTuple):
    """Mean, total variance, and by falling variance the components (rows) and their variances."""

    n: int
    sums: np.ndarray
    total: float
    components: np.ndarray
    variances: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(1, self.n)) @ self.components.T / np.sqrt(self.variances)


def usable_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) as doubles, without vectors that are null or hold null or non-finite entries.

    Vectors of another length than the commonest one are left out too (of equally common lengths the largest stays).
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("id"), values.alias("vector")).where(F.col("vector").isNotNull() & finite & (F.size(values) > 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a task, in blocks of bounded size."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            width = len(batch.column("vector")[at])
            part = batch.slice(at, max(1, CELLS // width))
            yield part.column("id"), part.column("vector").flatten().to_numpy().reshape(-1, width)
            at += part.num_rows


def add_up(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``partial(rows)`` over all blocks of rows; the result is as large as one of them, whatever the table's size."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _matrices(batches):
            own = partial(rows).ravel()
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, keep: int | None = None) -> Whitening:
    """The whitening of (id, vector) rows as ``usable_vectors`` gives them, with at most ``keep`` components.

    Every vector counts, repeated ones as often as they occur.  Directions without variance are left
    out: dependent dimensions don't stop the factorisation, since the last Gram matrix enters by its
    symmetric root.  No vectors, or only equal ones, give no components.
    """
    sums = add_up(vectors, lambda rows: np.append(rows.sum(0), len(rows)))
    if not len(sums):
        return Whitening(0, np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0))
    n, sums = int(sums[-1]), sums[:-1]
    mean, size, factors = sums / n, len(sums), []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = (rows - mean).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    whole, total = np.eye(size), 0.0
    for turn in range(PASSES):
        product = add_up(vectors, gram).reshape(size, size)
        if turn == 0:
            total = float(np.trace(product)) / n
        if turn == PASSES - 1 or not total:
            values, basis = np.linalg.eigh(product)
            whole = (basis * np.sqrt(np.maximum(values, 0))) @ basis.T @ whole
            break
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(product, 2)
        factor = _cholesky(product, shift if turn == 0 else 0.0)
        factors.append(factor)
        whole = factor @ whole
    _, spread, components = np.linalg.svd(whole)
    variances = spread**2 / n
    real = spread > spread[0] * NOTHING
    count = min(int(real.sum()), keep if keep is not None else size)
    return Whitening(n, sums, total, components[:count], variances[:count])


def _cholesky(product: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor; a matrix that isn't positive definite gets the smallest shift that helps."""
    step = np.finfo(float).eps * max(np.trace(product), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(product + shift * np.eye(len(product))).T
        except np.linalg.LinAlgError:
            shift = max(4 * shift, step)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """id and ``whitened``: every vector's coordinates along the components, each with variance one."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches):
            out = fitted.apply(rows)
            ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, pa.array(out.ravel()))], ["id", "whitened"])

    return vectors.mapInArrow(task, "id long, whitened array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    if not len(fitted.variances):
        return 0.0
    product = add_up(vectors, lambda rows: (lambda out: out.T @ out)(fitted.apply(rows)))
    return float(np.abs(product.reshape(len(fitted.variances), -1) / fitted.n - np.eye(len(fitted.variances))).max())
