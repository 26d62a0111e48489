"""Whitening of embeddings: centred, rotated to uncorrelated components and scaled to variance 1.

Entries are first put on a grid of whole numbers, whose sums and products Spark adds up exactly, so
the covariance has no rounding error whatever the order and number of tasks. A pivoted Cholesky
factorisation of that matrix gives a triangular factor; plane rotations make the factor's columns
orthogonal (one-sided Jacobi). Their squared lengths are the variances, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 4096
_LARGEST = 2.0**62


@dataclass(frozen=True)
class Whitening:
    """What a list of vectors has in common: its length and sums on the grid, and its components by falling variance."""

    grid: int
    n: int
    sums: list[int]
    components: np.ndarray  # one column per component with a variance above 0
    variances: np.ndarray
    total_variance: float


def on_grid(vectors: pd.Series, size: int, grid: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their entries times `grid`, rounded down.

    Usable are vectors of `size` finite entries, none of them null or beyond 62 bits on the grid.
    """
    found = np.fromiter((v is not None and len(v) == size for v in vectors), bool, len(vectors))
    if not found.any():
        return found, np.zeros((0, size), np.int64)
    values = np.floor(np.stack(vectors[found].to_list()).astype(np.float64) * grid)
    fine = (np.abs(values) < _LARGEST).all(1)  # false for what is not a number, too
    found[found] = fine
    return found, values[fine].astype(np.int64)


def _products(values: np.ndarray) -> np.ndarray:
    """values.T @ values without rounding: in floating point if all sums stay below 2**53, else in Python's integers."""
    if len(values) * float(np.abs(values).max(initial=0)) ** 2 < 2.0**53:
        real = values.astype(np.float64)
        return (real.T @ real).astype(np.int64).astype(object)
    exact = values.astype(object)
    return exact.T @ exact


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = matrix, one column per rank: triangular once its rows are put in pivot order."""
    left, waiting, factor = matrix.diagonal().copy(), np.ones(len(matrix), bool), np.zeros_like(matrix)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    for rank in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :rank]
        factor[:, rank] = np.where(waiting, matrix[pivot] - factor @ factor[pivot], 0) / np.sqrt(left[pivot])
        waiting[pivot] = False
        left = np.where(waiting, left - factor[:, rank] ** 2, 0)
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate the columns of a factor, two at a time, until all are orthogonal (one-sided Jacobi).

    Columns are paired as in a tournament, so that half of them rotate at once.
    """
    count = factor.shape[1] + factor.shape[1] % 2
    out = np.zeros((len(factor), count))
    out[:, : factor.shape[1]] = factor
    seats, turned = np.arange(count), count > 1
    while turned:
        turned = False
        for _ in range(count - 1):
            p, q = seats[: count // 2], seats[count // 2 :][::-1]
            a, b, common = (np.einsum("ij,ij->j", out[:, x], out[:, y]) for x, y in ((p, p), (q, q), (p, q)))
            apart = np.abs(common) > 4e-16 * len(factor) ** 0.5 * np.sqrt(a * b)
            if apart.any():
                turned = True
                p, q, a, b, common = p[apart], q[apart], a[apart], b[apart], common[apart]
                slope = (b - a) / (2 * common)
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                out[:, p], out[:, q] = cosine * (out[:, p] - tangent * out[:, q]), cosine * (out[:, q] + tangent * out[:, p])
            seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))
    return out


def fit_whitening(vectors: DataFrame, column: str = "embedding", grid: int = 1024) -> Whitening:
    """Learn from all vectors of a table.

    Left out are vectors that are null, hold a null or non-finite entry or one beyond 62 bits on the grid, or have
    another length than most (of equally frequent lengths, the largest counts). What reaches the driver are sums:
    half the square of the vectors' length. Without vectors, or if all are equal, there are no components.
    """
    lengths = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    upper = np.triu_indices(size)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                _, values = on_grid(batch[column].iloc[at : at + _ROWS_AT_ONCE], size, grid)
                n, sums, products = n + len(values), sums + values.astype(object).sum(0), products + _products(values)
        if n:
            told = [n, *sums, *products[upper]]
            yield pd.DataFrame({"place": np.arange(len(told)), "total": [Decimal(int(x)) for x in told]})

    parts = vectors.select(column).mapInPandas(summed, "place int, total decimal(38, 0)")
    totals = [int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
    n, sums = (totals[0], totals[1 : size + 1]) if totals else (0, [0] * size)
    products = np.zeros((size, size), object)
    products[upper] = totals[size + 1 :] or 0
    # Centred while still whole numbers; only the division rounds.
    centred = n * products - np.triu(np.outer(np.array(sums, object), np.array(sums, object)))
    covariance = (centred / max(1, n * n)).astype(np.float64)
    covariance = covariance + np.triu(covariance, 1).T
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (turned**2).sum(0)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > 0]
    return Whitening(grid, n, sums, turned[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fit: Whitening, components: int = 8, column: str = "embedding") -> DataFrame:
    """Project vectors (vec_id and `column`) on the leading components and divide by their standard deviations.

    Returns vec_id, deviation (the exact squared distance from the mean of the fitted vectors, on the grid and
    times their squared number; null if beyond 63 bits) and whitened, a list with at most `components` entries.
    Vectors that fitting would leave out have no row.
    """
    size, n, sums = len(fit.sums), fit.n, np.array(fit.sums, object)
    scaled = fit.components[:, :components] / np.sqrt(fit.variances[:components])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.iloc[at : at + _ROWS_AT_ONCE]
                found, values = on_grid(part[column], size, fit.grid)
                reach = n * float(np.abs(values).max(initial=0)) + float(max(map(abs, fit.sums), default=0))
                small = size * reach**2 < _LARGEST
                away = n * values - sums.astype(np.int64) if small else n * values.astype(object) - sums
                squares = (away**2).sum(1)
                if not small:
                    squares = pd.array([int(x) if x < 2**63 else None for x in squares], dtype="Int64")
                whitened = (away / max(1, n)).astype(np.float64) @ scaled
                yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy()[found], "deviation": squares, "whitened": pd.Series(list(whitened), dtype=object)})

    schema = vectors.select("vec_id").schema.add("deviation", "long")
    return vectors.select("vec_id", column).mapInPandas(run, f"vec_id {schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest distance of the whitened columns' covariance from the identity matrix, measured over all rows."""
    w = F.col("whitened")
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    return max(abs((c or 0.0) - (i == j)) for (i, j), c in zip(pairs, found, strict=True))
