"""Whitened principal components of an embedding table.

The covariance is factored without being formed into an eigenvalue problem: a pivoted
Cholesky factorisation of the centred scatter gives a triangular factor, and one-sided
Jacobi rotations make its columns orthogonal. Their squared norms are then the eigenvalues
and their directions the components, both to high relative accuracy, small ones included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.vectors import is_usable, matrix

ROWS = 1 << 14  # vectors multiplied at once


class Whitening(NamedTuple):
    """What the fit found: vectors, their sums, the components (columns), falling eigenvalues and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def apply(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """The vectors centred, projected and scaled to unit variance."""
        return (vectors - self.sums / self.n) @ self.components[:, :count] / np.sqrt(self.eigenvalues[:count])


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T == scatter``, a lower triangle with permuted rows.

    The largest remaining diagonal entry is eliminated first. What is left when none exceeds
    rounding errors is dropped, so ``f`` has as many columns as the scatter has dimensions
    with variance.
    """
    rest, columns = scatter.astype(float), []
    least = len(scatter) * np.finfo(float).eps * max(np.diag(scatter).max(initial=0.0), 0.0)
    for _ in range(len(scatter)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(scatter), len(columns))


def rotate_orthogonal(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """The factor's columns, rotated in pairs until all are orthogonal to double precision.

    Each round rotates disjoint pairs together; the rounds of a sweep meet every pair once.
    """
    width = factor.shape[1]
    f = np.concatenate([factor, np.zeros((len(factor), width % 2))], axis=1)
    order = np.arange(f.shape[1])
    for _ in range(sweeps if width > 1 else 0):
        largest = 0.0
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b, c = (np.einsum("ij,ij->j", f[:, x], f[:, y]) for x, y in ((p, p), (q, q), (p, q)))
            size = np.sqrt(a * b)
            turn = np.abs(c) > 1e-16 * size
            largest = max(largest, float(np.max(np.abs(c[turn]) / size[turn], initial=0.0)))
            zeta = np.where(turn, (b - a) / np.where(turn, 2 * c, 1.0), 0.0)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            f[:, p], f[:, q] = cosine * (f[:, p] - tangent * f[:, q]), cosine * (f[:, q] + tangent * f[:, p])
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-15 * len(factor):
            break
    return f[:, :width]


def _sum_by_row(parts: DataFrame, kind: str) -> DataFrame:
    """Arrays added up per ``place``; each task has given one array for a place."""

    def add(group: pa.Table) -> pa.Table:
        total = matrix(group.column("total").combine_chunks()).sum(axis=0)
        rows = group.column("rows").to_numpy().sum()
        return pa.table({"place": group.column("place")[:1], "rows": pa.array([rows], pa.int64()), "total": pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(total.dtype)))})

    return parts.groupBy("place").applyInArrow(add, f"place int, rows long, total array<{kind}>")


def scatter(vectors: DataFrame, column: str, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all vectors, each centred before it is multiplied.

    A task adds up its own vectors; the sums are added row by row on the executors, and the
    matrix of ``width`` rows is all that reaches the driver.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = centred(matrix(batch.column(0).slice(first, ROWS)).astype(float))
                total += rows.T @ rows
                n += len(rows)
        if n:
            yield pa.record_batch({"place": pa.array(range(width), pa.int32()), "rows": pa.array([n] * width, pa.int64()), "total": pa.array(total.tolist(), pa.list_(pa.float64()))})

    rows = _sum_by_row(map_batches(vectors.select(column), part, "place int, rows long, total array<double>"), "double").collect()
    return np.array([r["total"] for r in sorted(rows, key=lambda r: r["place"])]).reshape(width, width)


def fit(vectors: DataFrame, column: str) -> Whitening | None:
    """Components of all vectors of ``column``, an array of long or double.

    Vectors must be usable (see ``vectors.is_usable``). Where lengths differ, those of the
    most frequent length count (the longest among equals). None where there is no vector or
    all are equal. Sums of longs are exact.
    """
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            for width in np.unique(lengths):
                rows = matrix(batch.column(0).filter(pa.array(lengths == width)))
                n, total = found.get(int(width), (0, 0))
                found[int(width)] = [n + len(rows), total + rows.sum(axis=0)]
        if found:
            lists = pa.array([t.tolist() for _, t in found.values()], pa.list_(pa.int64() if kind == "bigint" else pa.float64()))
            yield pa.record_batch({"place": pa.array(list(found), pa.int32()), "rows": pa.array([n for n, _ in found.values()], pa.int64()), "total": lists})

    by_length = _sum_by_row(map_batches(vectors.select(column), part, f"place int, rows long, total array<{kind}>"), kind)
    best = by_length.orderBy(F.desc("rows"), F.desc("place")).first()
    if best is None:
        return None
    width, n, sums = best["place"], best["rows"], np.array(best["total"])
    mean = sums / n
    covariance = scatter(vectors.where(F.size(column) == width), column, width, lambda rows: rows - mean) / n
    rotated = rotate_orthogonal(cholesky_factor(covariance))
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")
    if not len(order):
        return None
    return Whitening(n, sums, rotated[:, order] / norms[order], norms[order] ** 2, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, column: str, model: Whitening, count: int) -> float:
    """Largest entry of the covariance of the whitened vectors less the identity.

    Measured over all vectors. Their mean is zero, as centred vectors were projected.
    """
    count = min(count, len(model.eigenvalues))
    found = scatter(vectors, column, count, lambda rows: model.apply(rows, count)) / model.n
    return float(np.abs(found - np.eye(count)).max())


def whiten(vectors: DataFrame, column: str, model: Whitening, count: int) -> DataFrame:
    """``vectors`` with ``whitened``: their first ``count`` whitened components, fewer if there are no more."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.apply(matrix(batch.column(column)).astype(float), count)
            yield batch.append_column("whitened", pa.array(rows.tolist(), pa.list_(pa.float64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return map_batches(vectors, project, f"{fields}, whitened array<double>")


def whitened_components(vectors: DataFrame, id_column: str, column: str, count: int = 8) -> DataFrame:
    """One row per vector and component: id, ``component`` (from 1, by falling variance),
    ``n`` vectors fitted, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``column`` is an array of long. Vectors that are NULL, empty, hold NULLs, or are shorter
    or longer than most, are left out; repeated ones count each time. Components without
    variance are left out: a table of equal vectors gives no rows. ``deviation`` is the exact
    sum of (n * entry - sum)**2, NULL where it doesn't fit a long. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column), F.col(column).alias("_vector")).where(is_usable("_vector"))
    schema = f"`{id_column}` {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows, "_vector")
    if model is None:
        return spark.createDataFrame([], schema)
    fitted = rows.where(F.size("_vector") == len(model.sums))
    error = identity_error(fitted, "_vector", model, count)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    steps = F.zip_with("_vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s))
    deviation = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: F.try_add(total, F.try_multiply(step, step)))
    explained = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues[:count]])
    each = whiten(fitted.withColumn("_deviation", deviation), "_vector", model, count)
    return each.select(F.col(id_column), "_deviation", F.posexplode("whitened").alias("_at", "_whitened")).select(
        id_column,
        (F.col("_at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("_deviation").alias("deviation"),
        F.col("_whitened").alias("whitened"),
        explained[F.col("_at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
