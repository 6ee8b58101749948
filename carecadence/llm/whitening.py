"""Whitening of vectors: principal components scaled to unit variance.

The components come from a QR factorisation of the centred vectors rather than from their covariance,
whose condition number is squared. Shifted CholeskyQR needs only sums over rows: a pass adds up the Gram
matrix of the vectors, its Cholesky factor R orthogonalises them by a triangular solve, and further
passes do the same to the result until nothing is left to correct. The product of the factors is the R of
all rows, and its singular vectors are the components. A small shift keeps the first factor
computable whatever the vectors are.

Vectors hold whole numbers, so that sums and means are exact; ``whole`` makes them from fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.llm.tables import discard, staged

PASSES = 3  # of Gram sums; two after the shifted one reach double precision
PARTS = 64  # sums that reach the driver in each pass, whatever the number of tasks
ROWS = 4096  # vectors worked on at once
NEGLIGIBLE = 1e-11  # share of the largest singular value under which a direction has no extent
LARGEST = 2.0**40
EPSILON = np.finfo(float).eps


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(sound, F.lit(False))


def whole(vector: Column | str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Components in whole steps of 1 / ``steps``, rounded down, plus ``offset``. Steps beyond 2 ** 40 are cut to
    that."""

    def one(c: Column) -> Column:
        step = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * steps))
        return F.floor(step).cast("long") + offset

    return F.transform(vector, one)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """``of`` (a sum over a block of vectors), added up over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches, "x"):
            total = of(block) if total is None else total + of(block)
        if total is not None:
            part = TaskContext.get().partitionId() % PARTS
            yield pa.RecordBatch.from_pydict({"part": [part], "kind": [total.dtype.str], "total": [total.tobytes()]})

    def add(totals: pa.Table) -> pa.Table:
        kind = totals["kind"][0].as_py()
        total = sum(np.frombuffer(t.as_buffer(), dtype=kind) for t in totals["total"])
        return pa.table({"kind": [kind], "total": [total.tobytes()]})

    parts = rows.mapInArrow(sums, "part long, kind string, total binary").groupBy("part").applyInArrow(add, "kind string, total binary")
    return sum(np.frombuffer(row.total, dtype=row.kind) for row in parts.collect())


def _solve(block: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``block`` times the inverse of the upper triangular ``r``."""
    solved = np.array(block, dtype=float)
    for j in range(len(r)):
        solved[:, j] = (solved[:, j] - solved[:, :j] @ r[:j, j]) / r[j, j]
    return solved


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular Cholesky factor of ``gram``, shifted as far as it takes."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * EPSILON * np.trace(gram))


@dataclass
class Whitening:
    """``count`` vectors with the given ``sums`` per dimension. ``components`` are columns, by falling
    ``variances``; those without variance are left out. ``total`` is the variance of all dimensions.
    ``error`` is the largest entry by which the covariance of the whitened vectors differs from the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def centred(self, block: np.ndarray) -> np.ndarray:
        """Exact distances to the mean, times the number of vectors."""
        exact = np.abs(block).max(initial=0) < 2**62 / max(1, self.count)
        return self.count * (block if exact else block.astype(object)) - self.sums

    def applied(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(float) / self.count) @ self.components / np.sqrt(self.variances)


def fitted(vectors: DataFrame, most: int = 16) -> Whitening:
    """Up to ``most`` components of the distinct vectors in the only column, arrays of whole numbers of one
    length. No or equal vectors have no components."""
    rows = staged(vectors.toDF("x").distinct())
    head = rows.first()
    if head is None or not head.x:
        return Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(head.x)
    count, *sums = _summed(rows, lambda x: np.append(len(x), x.sum(axis=0))).tolist()
    found = Whitening(count, np.array(sums), np.zeros((size, 0)), np.zeros(0), 0.0)

    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = found.centred(x).astype(float) / count
        for factor in factors:
            q = _solve(q, factor)
        return (q.T @ q).ravel()

    for i in range(PASSES):
        now = _summed(rows, gram).reshape(size, size)
        if not i and not now.any():
            discard(rows)
            return found
        factors.append(_factor(now, 0.0 if i else 11 * size * EPSILON * np.trace(now)))
    r = np.eye(size)
    for factor in factors:
        r = factor @ r
    _, extent, components = np.linalg.svd(r)
    kept = int((extent[:most] > NEGLIGIBLE * extent[0]).sum())
    found.components, found.variances = components[:kept].T, extent[:kept] ** 2 / count
    found.total = float((extent**2).sum() / count)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = found.applied(found.centred(x))
        return (white.T @ white).ravel() / count

    found.error = float(np.abs(_summed(rows, covariance).reshape(kept, kept) - np.eye(kept)).max())
    discard(rows)
    return found


def whitened(rows: DataFrame, model: Whitening, key: str, vector: str) -> DataFrame:
    """For each row and component: ``key``, component (from 1), n (vectors fitted), deviation (squared distance
    to the mean, times n squared; null where a long can't hold it), whitened, explained (the component's
    share of the variance) and identity_error. Vectors must be as long as those fitted."""
    kind = rows.schema[key].dataType.simpleString()
    kept = len(model.variances)
    numbers = np.arange(1, kept + 1)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, "x"):
            if not kept:
                return
            centred = model.centred(block)
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**62
            squares = (centred if fits.all() else centred.astype(object)) ** 2
            deviation = [int(d) if d < 2**63 else None for d in squares.sum(axis=1).tolist()]
            each = pa.array(np.repeat(np.arange(len(block)), kept))
            columns = {
                key: part.column(0).take(each),
                "component": pa.array(np.tile(numbers, len(block)), pa.int32()),
                "n": pa.array(np.full(len(each), model.count)),
                "deviation": pa.array(deviation, pa.int64()).take(each),
                "whitened": pa.array(model.applied(centred).ravel()),
                "explained": pa.array(np.tile(model.variances / model.total, len(block))),
                "identity_error": pa.array(np.full(len(each), model.error)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.select(key, F.col(vector).alias("x")).mapInArrow(apply, schema)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Fit ``vector`` in whole steps of 1/64 and whiten all rows (see ``whitened``).

    A vector that is null, or has null or non-finite components, is left out, and so is one of another
    length than most have. Repeated vectors are fitted once but every row is returned, repeated keys
    included. An empty table, or one with equal vectors only, gives an empty result. Other columns are ignored.
    """
    sound = rows.filter(finite(vector)).select(F.col(key), whole(vector).alias("x"))
    lengths = sound.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is not None:
        sound = sound.filter(F.size("x") == lengths["size"])
    return whitened(sound, fitted(sound.select("x")), key, "x")
