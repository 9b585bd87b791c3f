"""Whitening of an embedding table: decorrelated components of unit variance.

Vectors are put on a fixed integer grid, so every sum is exact.  The
covariance comes from variances alone: for two dimensions i and j,
2 cov(i, j) = var(i + j) - var(i) - var(j).  Spark sums the squared centred
values of every dimension and of every sum of two; these few numbers, which
depend on the dimensions and not on the rows, give the matrix whose
eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_scratch_folder

STEPS = 64            # grid steps per unit
SHIFT = 1_000_000     # keeps usual grid values positive
LARGEST = 2.0 ** 55   # entries beyond do not fit the grid's 64-bit integers
EXACT = 2 ** 20       # rows summed at once; squares of smaller values cannot overflow
FLAT = 1e-12          # eigenvalues below this share of the largest carry no variance

_SUMS = "position int, total decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: row count, sums, components as columns, their eigenvalues and their share of the variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def on_grid(vector: Column | str) -> Column:
    """Integer grid values of a vector; null if it is null or has null, non-finite or oversized entries."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    return F.when(~bad, F.transform(v, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column; all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _integers(values: np.ndarray, factor: int = 1) -> np.ndarray:
    """The same integers in a type in which ``factor`` times their squares is exact."""
    largest = max(-int(values.min()), int(values.max()), 1) if values.size else 1
    return values if largest * largest * factor < 2 ** 62 else values.astype(object)


def _totals(rows: DataFrame, statistic) -> list[int]:
    """Exact totals over all rows of an integer statistic with a fixed number of columns."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            x = _matrix(batch.column(0))
            if len(x):
                found = statistic(x)
                totals = found if totals is None else [a + b for a, b in zip(totals, found)]
        if totals is not None:
            values = pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), values], ["position", "total"])

    sums = rows.select("x").mapInArrow(partial, _SUMS).groupBy("position").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in sorted(sums.collect(), key=lambda r: r["position"])]


def _column_sums(x: np.ndarray) -> list[int]:
    return [int(t) for t in _integers(x, EXACT).sum(0)]


def squared_deviations(centre: list[int]):
    """Squares of every dimension and of every sum of two, around ``centre``; also the plain sums around it."""

    def statistic(x: np.ndarray) -> list[int]:
        y = _integers(x - np.array(centre), 4 * EXACT)
        totals = [int(t) for t in y.sum(0)]
        totals += [int(t) for t in (y * y).sum(0)]
        for i in range(y.shape[1] - 1):
            both = y[:, i:i + 1] + y[:, i + 1:]
            totals += [int(t) for t in (both * both).sum(0)]
        return totals

    return statistic


def covariance(n: int, totals: list[int], dimensions: int) -> np.ndarray:
    """Covariance matrix from the totals of ``squared_deviations``, exact up to the last division."""
    rest, squares, pairs = totals[:dimensions], totals[dimensions:2 * dimensions], iter(totals[2 * dimensions:])
    variance = [n * q - s * s for q, s in zip(squares, rest)]  # n**2 times the variance
    out = np.diag([v / (n * n) for v in variance])
    for i in range(dimensions):
        for j in range(i + 1, dimensions):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - variance[i] - variance[j]) / (2 * n * n)
    return out


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and grid values ``x`` of all usable rows, stored on shared storage.

    Vectors of another length than most (on a tie: than the longest) have
    no place in the same space and are left out, as are empty ones.
    """
    spark = embeddings.sparkSession
    path = new_scratch_folder(spark, "whitening")
    embeddings.select("vec_id", on_grid("embedding").alias("x")).where(F.size("x") > 0).write.parquet(path)
    rows = spark.read.parquet(path)
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.where(F.size("x") == F.lit(usual))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Every grid vector ``x`` once, stored on shared storage."""
    path = new_scratch_folder(rows.sparkSession, "whitening-fit")
    rows.select("x").distinct().write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def learn_whitening(fit: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on all rows of ``fit``, grid vectors ``x`` of one length; None without rows."""
    n = fit.count()
    if not n:
        return None
    sums = _totals(fit, _column_sums)
    totals = _totals(fit, squared_deviations([(2 * s + n) // (2 * n) for s in sums]))
    matrix = covariance(n, totals, len(sums))
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    trace = float(np.trace(matrix))
    explained = values[order] / trace if trace > 0 else np.full(len(order), np.nan)
    return Whitening(n, sums, vectors[:, order], values[order], explained)


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """n times every value minus the dimension's sum: the exact distance from the mean, n times."""
    largest = max(abs(int(x.min())), abs(int(x.max())))
    x = x if largest * model.n < 2 ** 61 else x.astype(object)
    return x * model.n - np.array(model.sums, dtype=x.dtype)


def _project(deviations: np.ndarray, model: Whitening) -> np.ndarray:
    """Coordinates on the components, divided by their standard deviation; NaN where there is no variance."""
    scale = np.where(model.eigenvalues > FLAT * max(model.eigenvalues.max(), 0), model.eigenvalues, np.nan)
    return (deviations.astype(np.float64) / model.n) @ model.components / np.sqrt(scale)


def whiten(x: Column | str, model: Whitening) -> Column:
    """Exact squared deviation of a grid vector and its whitened coordinates.

    ``deviation`` is null if it does not fit a long; a coordinate is null
    if its component has no variance.
    """

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        deviations = _deviations(_matrix(column), model)
        exact = _integers(deviations, deviations.shape[1])
        total = [int(t) for t in (exact * exact).sum(1)]
        coordinates = _project(deviations, model)
        flat = pa.array(coordinates.ravel(), pa.float64(), mask=np.isnan(coordinates.ravel()))
        offsets = np.arange(len(column) + 1, dtype=np.int32) * coordinates.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array([t if t < 2 ** 63 else None for t in total], pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["deviation", "whitened"])

    return project(x)


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened rows of ``fit`` and the identity matrix.

    Components without variance are left out; null if there is no other.
    """
    width = len(model.eigenvalues)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width + width)
        for batch in batches:
            x = _matrix(batch.column(0))
            if len(x):
                w = _project(_deviations(x, model), model)
                total += np.concatenate(((w.T @ w).ravel(), w.sum(0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["position", "total"])

    sums = fit.select("x").mapInArrow(partial, "position int, total double").groupBy("position").agg(
        F.sum("total").alias("total")).collect()
    totals = np.array([r["total"] for r in sorted(sums, key=lambda r: r["position"])]) / model.n
    products, means = totals[:width * width].reshape(width, width), totals[width * width:]
    error = np.abs(products - np.outer(means, means) - np.eye(width))
    return None if np.isnan(error).all() else float(np.nanmax(error))


def whiten_embeddings(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row per usable vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Vectors that are null or empty, that hold null, non-finite or oversized
    entries, or that have an unusual length give no rows.  Repeated rows
    give repeated results but count once in the fit; a null id is kept.
    An empty table gives an empty result.
    """
    rows = grid_vectors(embeddings)
    fit = distinct_vectors(rows)
    model = learn_whitening(fit, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double") for e in model.explained])
    found = rows.select("vec_id", whiten("x", model).alias("v")).select(
        "vec_id", "v.deviation", F.posexplode("v.whitened").alias("i", "whitened"))
    return found.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                        "deviation", "whitened", shares[F.col("i")].alias("explained"),
                        F.lit(identity_error(fit, model)).cast("double").alias("identity_error"))
