"""Embeddings projected on their leading principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.eigen import leading_eigenvectors
from tickvault.llm.rows import stored

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**40  # units; larger entries count as this one
MERGERS = 32
FLAT = 1e-12  # a component with less than this part of the largest variance has none


def _vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of ``size`` entries, and their entries in whole units."""
    right = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    entries = column.filter(right).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(entries).all(axis=1)
    units = np.floor(np.clip(entries[finite] * SCALE, -LARGEST, LARGEST)).astype(np.int64) + OFFSET
    return np.flatnonzero(right.to_numpy(zero_copy_only=False))[finite], units


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and exact sum of the usable vectors of each length, once per task."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for size in pc.unique(pc.list_value_length(batch.column(0)).drop_null()).to_pylist():
            if not size:
                continue
            _, units = _vectors(batch.column(0), size)
            n, total = found.get(size, (0, np.zeros(size, np.int64)))
            found[size] = n + len(units), total + units.sum(axis=0)
    found = {size: x for size, x in found.items() if x[0]}
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.int32()), pa.array([n for n, _ in found.values()], pa.int64()),
         pa.array([x.tolist() for _, x in found.values()], pa.list_(pa.int64()))], ["size", "n", "total"])


def _one(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([matrix.ravel().tolist()], pa.list_(pa.float64()))], ["matrix"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.column(0):
            matrix = row.values.to_numpy()
            total = matrix.copy() if total is None else total + matrix
    if total is not None:
        yield _one(total)


def _gathered(parts: DataFrame) -> np.ndarray:
    """The sum of one matrix per task, added up by a few tasks first and then by one."""
    for merging in (MERGERS, 1):
        parts = parts.repartition(merging).mapInArrow(_merge, "matrix array<double>")
    return np.array(parts.first()[0])


def _centred(units: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    return (n * units - total) / n


def _products(batches: Iterable[pa.RecordBatch], n: int, total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Products of the centred entries of one task's vectors."""
    out = np.zeros((len(total), len(total)))
    for batch in batches:
        x = _centred(_vectors(batch.column(0), len(total))[1], n, total)
        out += x.T @ x
    yield _one(out)


def _squares(rows: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where one doesn't fit 64 bits."""
    if not rows.size or float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2.0**62:
        return pa.array((rows * rows).sum(axis=1))
    exact = [sum(x * x for x in row) for row in rows.tolist()]
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def _project(batches: Iterable[pa.RecordBatch], n: int, total: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, units = _vectors(batch.column(1), len(total))
        white = _centred(units, n, total) @ axes
        ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * axes.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at)), _squares(n * units - total), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
            ["vec_id", "deviation", "whitened"])


def _spread(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Products of whitened entries and of a constant one, so that the sums come along."""
    out = np.zeros((size + 1, size + 1))
    for batch in batches:
        white = batch.column(0).flatten().to_numpy().reshape(len(batch.column(0)), size)
        white = np.hstack([white, np.ones((len(white), 1))])
        out += white.T @ white
    yield _one(out)


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the leading principal components, all with variance one.

    Entries are taken in whole units, floor(1024 x) + 100000, so that the mean is exact. The covariance
    (divisor: number of vectors) is added up from centred entries, task by task. Its eigenvectors are found
    on the driver, which holds a few matrices of the vectors' length squared, whatever the number of vectors.

    Returns (vec_id, n, deviation, whitened, explained, identity_error): the number of vectors used; the
    squared distance from the mean times n squared, exact, null beyond 64 bits; one coordinate per component,
    largest variance first; each component's share of the total variance; and how far the coordinates'
    covariance is from the identity at most.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, as are vectors of
    another length than the most common one. Repeated rows and null keys count and come back like any other.
    Directions without variance are no components: equal vectors give empty lists. Without usable vectors
    the result is empty.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector"))
    schema = T.StructType([rows.schema["vec_id"], *T.StructType.fromDDL("deviation long, whitened array<double>")])
    sums = stored(rows.select("vector").mapInArrow(_totals, "size int, n long, total array<long>"), "vector-sums")
    usual = sums.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        n, white, explained, error = 0, vectors.sparkSession.createDataFrame([], schema), [], 0.0
    else:
        n = usual.n
        places = sums.where(F.col("size") == usual.size).select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total"))
        total = np.array([r.total for r in places.orderBy("pos").collect()])
        parts = rows.select("vector").mapInArrow(lambda b: _products(b, n, total), "matrix array<double>")
        covariance = _gathered(parts).reshape(usual.size, usual.size) / n
        variances, axes = leading_eigenvectors(covariance, min(components, usual.size))
        real = variances > FLAT * max(variances[0], 1.0)
        variances, axes = variances[real], axes[:, real]
        explained = (variances / covariance.trace()).tolist()
        white = stored(rows.mapInArrow(lambda b: _project(b, n, total, axes / np.sqrt(variances)), schema), "whitened")
        moments = _gathered(white.select("whitened").mapInArrow(lambda b: _spread(b, len(variances)), "matrix array<double>"))
        moments = moments.reshape(len(variances) + 1, -1) / n
        spread = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        error = float(np.abs(spread - np.eye(len(variances))).max(initial=0))
    shares = F.array(*[F.lit(x) for x in explained]).cast("array<double>")
    return white.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"),
                        F.lit(error).alias("identity_error"))
