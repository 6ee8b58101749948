"""Exact top-k search by histogram selection.

Every query is scored against every vector. The scores are not kept: each pass only counts, per
query, how many fall into each bin of a range, finds the bin that holds the k-th highest and makes it
the next pass's range, until the k-th score is known exactly. A last pass then keeps the scores at or
above it and breaks ties by id.

Queries go out in blocks of bounded size, as the stated query set of a search; vectors are never
moved or paired up by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.llm.tables import staged

SCALE = 1024
BINS = 1024
# Queries sent out at once: this many vectors and histograms are what a task holds.
QUERY_BLOCK = 1024
ROWS_AT_ONCE = 2048
_EXACT = 2.0**53  # whole numbers below it are exact in double arithmetic


def _whole(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """floor(SCALE * x) of each component, row after row, and where each row starts."""
    ends = np.asarray(vectors.offsets)
    flat = vectors.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]].astype(np.float64)
    return np.floor(SCALE * flat), ends - ends[0]


def _tiles(ids: pa.Array, vectors: pa.Array, dims: set[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix of the vectors of one length at a time, a bounded number of rows each."""
    flat, ends = _whole(vectors)
    keys, sizes = ids.to_numpy(zero_copy_only=False), np.diff(ends)
    for dim in sorted(dims & set(sizes.tolist())):
        rows = np.flatnonzero(sizes == dim)
        for at in range(0, len(rows), ROWS_AT_ONCE):
            some = rows[at : at + ROWS_AT_ONCE]
            yield keys[some], flat[ends[some][:, None] + np.arange(dim)]


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, exact also where doubles would round."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if most < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class _Block:
    """A block of queries of any lengths, with the range in which each k-th score is sought."""

    def __init__(self, rows: list, k: int, bound: float):
        self.ids = np.array([r[0] for r in rows], dtype=np.int64)
        by_dim: dict[int, list[int]] = {}
        for i, r in enumerate(rows):
            by_dim.setdefault(len(r[1]), []).append(i)
        self.groups = {
            dim: (np.array(at), np.floor(SCALE * np.array([rows[i][1] for i in at], dtype=np.float64)))
            for dim, at in by_dim.items()
        }
        widest = np.zeros(len(rows))
        for at, matrix in self.groups.values():
            widest[at] = np.abs(matrix).sum(axis=1) * bound
        reach = np.minimum(widest, 2.0**62 - 1).astype(np.int64)
        self.low = -reach
        self.span = 2 * reach + 1  # of the range
        self.width = (self.span + BINS - 1) // BINS  # of a bin
        self.need = np.full(len(rows), k, dtype=np.int64)

    def narrow(self, counts: np.ndarray) -> None:
        """Go on in the bin that holds the k-th score; with too few scores, in the lowest."""
        above = np.cumsum(counts[:, ::-1], axis=1)
        down = np.minimum((above < self.need[:, None]).sum(axis=1), BINS - 1)
        passed = np.where(down > 0, above[np.arange(len(down)), np.maximum(down - 1, 0)], 0)
        self.need = self.need - passed
        self.low = self.low + (BINS - 1 - down) * self.width
        self.span = self.width
        self.width = (self.span + BINS - 1) // BINS


def _histogram(block: _Block) -> Callable:
    """Counts per query and bin of a task's vectors, from the highest bin down to the one in which
    the task alone would have enough: the k-th score of all can't lie lower."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(block.ids), BINS), dtype=np.int64)
        for batch in batches:
            for ids, matrix in _tiles(batch.column(0), batch.column(1), set(block.groups)):
                at, queries = block.groups[matrix.shape[1]]
                offset = _scores(queries, matrix) - block.low[at][:, None]
                bins = offset // block.width[at][:, None]
                other = ids[None, :] != block.ids[at][:, None]
                counted = (offset >= 0) & (offset < block.span[at][:, None]) & other
                cells = (at[:, None] * BINS + bins)[counted]
                counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, cell = np.nonzero((counts > 0) & (higher < block.need[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(cell), pa.array(counts[query, cell])], names=["query", "bin", "n"]
        )

    return run


def _winners(block: _Block) -> Callable:
    """Rows scored at or above each query's k-th score. Of a task's ties at it, the smallest ids
    suffice, as many as are still needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in _tiles(batch.column(0), batch.column(1), set(block.groups)):
                at, queries = block.groups[matrix.shape[1]]
                scores = _scores(queries, matrix)
                other = ids[None, :] != block.ids[at][:, None]
                query, row = np.nonzero((scores >= block.low[at][:, None]) & other)
                value = scores[query, row]
                tied = value == block.low[at][query]
                order = np.lexsort((ids[row], ~tied, query))
                query, row, value, tied = query[order], row[order], value[order], tied[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                kept = ~tied | (place < block.need[at][query])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids[at][query[kept]]), pa.array(ids[row[kept]]), pa.array(value[kept])],
                    names=["query_id", "id", "score"],
                )

    return run


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` highest scores of each query among all rows but its own (all, if fewer): query_id,
    rank (from 1), ``id_column``, score; ties go to the smaller id.

    A component x counts as floor(1024 * x); a score is the inner product of such whole numbers,
    defined for vectors of equal length. Rows whose id or vector is null, or whose vector holds a null
    or non-finite component, take no part, nor do empty vectors. Rows with an id of their own each
    count, with equal vectors too; exact repeats of a row count once, and where one id has several
    vectors the smallest is its query. An empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.filter(F.col(id_column).isNotNull() & (F.size(vector) > 0) & finite)
    rows = staged(
        valid.withColumn("is_query", is_query)
        .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), "is_query")
        .distinct()
    )
    queries = staged(rows.filter("is_query").groupBy("id").agg(F.min("vector").alias("vector")))
    candidates = rows.select("id", "vector")
    largest = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0.0
    bound = abs(np.floor(-SCALE * float(largest)))

    found, last = [], None
    while True:
        rest = queries if last is None else queries.filter(F.col("id") > last)
        some = rest.orderBy("id").limit(QUERY_BLOCK).collect()
        if not some:
            break
        last = some[-1][0]
        block = _Block(some, k, bound)
        exact = False
        while not exact:
            exact = bool((block.width == 1).all())
            counts = np.zeros((len(some), BINS), dtype=np.int64)
            shares = candidates.mapInArrow(_histogram(block), "query long, bin long, n long")
            for query, cell, n in shares.groupBy("query", "bin").agg(F.sum("n")).toLocalIterator():
                counts[query, cell] = n
            block.narrow(counts)
        found.append(staged(candidates.mapInArrow(_winners(block), "query_id long, id long, score long")))
    if not found:
        found = [spark.createDataFrame([], "query_id long, id long, score long")]
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionAll(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
