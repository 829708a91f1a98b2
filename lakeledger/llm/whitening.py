"""Whitening of embeddings: centred components without correlation, each with variance one.

The scatter of all distinct vectors is factored by a pivoted Cholesky
decomposition.  One-sided Jacobi rotations then turn the columns of the triangular
factor until they stand at right angles: their squared lengths are the variances
and their directions the components.  The scatter is never diagonalised itself,
which would lose the digits of small variances.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged

EPSILON = np.finfo(float).eps
SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length; ``components`` has a row for each, by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ (self.components / np.sqrt(self.variances)[:, None]).T


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """Columns whose products with themselves add up to ``scatter``, as many as its rank; largest remainders come first."""
    left, factor = scatter.diagonal().copy(), np.zeros_like(scatter)
    least = EPSILON * len(left) * left.max(initial=0)
    waiting = np.ones(len(left), bool)
    for k in range(len(left)):
        pivot = np.where(waiting, left, -np.inf).argmax()
        if left[pivot] <= least:
            return factor[:, :k]
        waiting[pivot] = False
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[waiting, k] = (scatter[waiting, pivot] - factor[waiting, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left -= factor[:, k] ** 2
    return factor


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor``, as rows, rotated in pairs until all stand at right angles."""
    rows = np.vstack([factor.T, np.zeros((factor.shape[1] % 2, len(factor)))])
    half, order = len(rows) // 2, np.arange(len(rows))
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(rows) - 1):  # every row meets every other once
            a, b = order[:half], order[half:][::-1]
            x, y = rows[a], rows[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            some = np.abs(xy) > EPSILON * np.sqrt(xx * yy)
            turned |= some.any()
            ratio = (yy - xx)[some] / (2 * xy[some])
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            rows[a[some]], rows[b[some]] = cosine * x[some] - sine * y[some], sine * x[some] + cosine * y[some]
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    return rows[: factor.shape[1]]


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) of the vectors of each length in a batch."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(len(rows), length)


def _summed(vectors: DataFrame, parts) -> dict[int, np.ndarray]:
    """Adds up what ``parts`` gives for the matrices of all batches, by vector length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _matrices(batch.column(0)):
                length = matrix.shape[1]
                sums[length] = sums.get(length, 0) + parts(matrix)
        yield pa.RecordBatch.from_pydict(
            {"length": pa.array(sums, pa.int32()), "parts": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))}
        )

    rows = vectors.mapInArrow(run, "length int, parts array<double>").select("length", F.posexplode("parts"))
    # One number for each entry of a sum, however many vectors and tasks there are.
    table = rows.groupBy("length", "pos").agg(F.sum("col").alias("sum")).toArrow().sort_by([("length", "ascending"), ("pos", "ascending")])
    lengths, values = table["length"].to_numpy(), table["sum"].to_numpy()
    return {int(length): values[lengths == length] for length in np.unique(lengths)}


def is_finite(vector: str | Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> tuple[dict[int, Whitening], dict[int, float]]:
    """What whitens the vectors in ``column``, by their length, and how well that does.

    Each distinct vector counts once, so copies carry no weight.  Vectors that
    are null or hold null or infinite entries or NaN take no part.  Vectors of
    different lengths are different spaces, each with a whitening of its own.  It has as many
    components as the vectors span, ``components`` at most: none for a single
    vector.  Sums of whole numbers are exact up to 2 ** 53.

    The second result is the largest difference between the covariance of the whitened
    vectors, measured over all of them, and the identity; 0 without components.
    """
    distinct = staged(vectors.where(is_finite(column)).where(F.size(column) > 0).select(column).distinct(), "distinct-vectors")
    counted = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)))
    centres = {length: sums[:-1] / sums[-1] for length, sums in counted.items()}

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - centres[x.shape[1]]
        return (centred.T @ centred).ravel()

    found = {}
    for length, values in _summed(distinct, scatter).items():
        covariance = values.reshape(length, length) / counted[length][-1]
        rotated = rotated_columns(cholesky_factor(covariance))
        variances = (rotated**2).sum(axis=1)
        order = np.argsort(-variances, kind="stable")[:components]
        axes = rotated[order] / np.sqrt(variances[order])[:, None]
        signs = np.sign(np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)) if len(axes) else 1
        found[length] = Whitening(int(counted[length][-1]), counted[length][:-1], axes * signs, variances[order], covariance.trace())

    def products(x: np.ndarray) -> np.ndarray:
        white = found[x.shape[1]].whitened(x)
        return (white.T @ white).ravel()

    errors = {}
    for length, values in _summed(distinct, products).items():
        size = len(found[length].variances)
        errors[length] = float(np.abs(values.reshape(size, size) / found[length].count - np.eye(size)).max(initial=0))
    return found, {length: errors.get(length, 0.0) for length in found}


def whiten(models: dict[int, Whitening], vectors: DataFrame, column: str, out: str = "whitened") -> DataFrame:
    """Adds ``out``, the components of each vector; null where it takes no part or has an unknown length."""

    @F.arrow_udf("array<double>")
    def components(column: pa.Array) -> pa.Array:
        found = [None] * len(column)
        for rows, matrix in _matrices(column):
            if model := models.get(matrix.shape[1]):
                for row, values in zip(rows.tolist(), model.whitened(matrix).tolist(), strict=True):
                    found[row] = values
        return pa.array(found, pa.list_(pa.float64()))

    return vectors.withColumn(out, components(F.when(is_finite(column), F.col(column))))
