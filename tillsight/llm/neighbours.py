"""Approximate nearest neighbours by collision counting over single projections.

Each part of the vectors keeps one sorted array for every random projection. A query opens a
window around its own projection in each array; widening the windows step by step (virtual
rehashing) needs no second index. A vector that falls into the windows of enough projections is a
candidate, and candidates are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import state_dir
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

FOUND = "query_id long, vec_id long, score double"


def usable(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) by vector length, without null, zero and non-finite vectors."""
    rows: dict[int, tuple[list, list]] = {}
    for i, v in zip(ids.to_pylist(), vectors.to_pylist()):
        if i is not None and v and None not in v:
            at = rows.setdefault(len(v), ([], []))
            at[0].append(i)
            at[1].append(v)
    out = {}
    for n, (i, v) in rows.items():
        matrix = np.array(v, np.float64)
        good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        if good.any():
            out[n] = np.array(i, np.int64)[good], matrix[good]
    return out


class ProjectionIndex:
    """Sorted projections of one part of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        hashed = (vectors @ self.lines).T
        self.order = np.argsort(hashed, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashed, self.order, axis=1)
        self.width = np.maximum(hashed.std(axis=1), 1e-12)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float,
               enough: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, ids, exact distances) of the part's ``k`` nearest candidates for each query."""
        centres = (queries @ self.lines).T
        n, projections = len(self.ids), len(self.order)
        needed, wanted = max(1, int(share * projections)), min(n, max(20 * k, int(enough * n)))
        waiting, half = np.arange(len(queries)), 0.5
        while len(waiting):
            reach = half * self.width
            low = [np.searchsorted(s, c[waiting] - r) for s, c, r in zip(self.sorted, centres, reach)]
            high = [np.searchsorted(s, c[waiting] + r, "right") for s, c, r in zip(self.sorted, centres, reach)]
            later = []
            for at, (q, first, end) in enumerate(zip(waiting.tolist(), np.array(low).T.tolist(), np.array(high).T.tolist())):
                inside = np.concatenate([o[a:b] for o, a, b in zip(self.order, first, end)])
                near = np.flatnonzero(np.bincount(inside, minlength=n) >= needed)
                if len(near) < wanted and len(inside) < n * projections:
                    later.append(q)
                    continue
                near = near[self.ids[near] != query_ids[q]]
                distance = np.sqrt(((self.vectors[near] - queries[q]) ** 2).sum(axis=1))
                best = np.lexsort((self.ids[near], distance))[:k]
                yield int(query_ids[q]), self.ids[near][best], distance[best]
            waiting, half = np.array(later, np.int64), half * 1.3


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, projections: int = 64, share: float = 0.9,
                       enough: float = 0.15, seed: int = 7, block: int = 4096, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors by Euclidean distance.

    A vector is a candidate if it falls into the windows of ``share`` of the ``projections``; each
    part of the table (an Arrow batch) widens them until ``enough`` of its vectors are candidates, at
    least 20 ``k``, or all. A vector is never its own neighbour; ties go to the smaller id. Null, empty and zero
    vectors, and those with null or non-finite components, take no part; only vectors of equal
    length are compared. Queries are taken in blocks of ``block`` and each block searches all vectors.
    """
    spark = vectors.sparkSession
    folder = state_dir(spark, "neighbours")
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))

    def search_block(rows: list) -> None:
        ids, found = zip(*rows)
        asked = spark.sparkContext.broadcast(usable(pa.array(ids), pa.array(found)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, (ids, matrix) in usable(batch.column(0), batch.column(1)).items():
                    if length not in asked.value:
                        continue
                    index = ProjectionIndex(ids, matrix, projections, seed)
                    for query_id, near, distance in index.search(*asked.value[length], k, share, enough):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(distance)],
                            names=["query_id", "vec_id", "score"])

        chosen.mapInArrow(search, FOUND).write.mode("append").parquet(folder)
        asked.unpersist()

    spark.createDataFrame([], FOUND).write.parquet(folder)
    rows: list = []
    for row in queries.select(F.col(id_column).cast("long"), vector_column).where(
            F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).toLocalIterator():
        rows.append((row[0], row[1]))
        if len(rows) == block:
            search_block(rows)
            rows = []
    if rows:
        search_block(rows)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (spark.read.schema(FOUND).parquet(folder).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
