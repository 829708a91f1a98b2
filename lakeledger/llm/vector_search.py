"""Exact search for the vectors with the highest inner products, pruned by score bounds.

Vectors are cut into shards, strong ones first, and queries into blocks.  A shard
lists the values of each component by itself.  For a query, the k-th best score
so far splits the components: the weak ones together can't lift any vector that
high, so the others, the essential ones, are read first for all vectors.  The weak
ones are then probed, the strongest first, and only for vectors still in reach.  A
task carries the scores it has reached from shard to shard; the best of all shards
are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged
from lakeledger.llm.text import rows_of

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
# Vectors scored in full at first, and the parts in which weak components are probed.
FIRST_VECTORS = 64
PROBES = 4


def _packed(size: int):
    """Rows (ids, width, values) of up to ``size`` vectors, scaled to whole numbers; unusable vectors are left out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def packed(width: int) -> pa.RecordBatch:
            ids, rows = held.pop(width)
            values = np.array(rows, np.int64).reshape(len(ids), width)
            strong_first = np.argsort(-np.linalg.norm(values.astype(np.float64), axis=1), kind="stable")
            ids, values = np.array(ids, np.int64)[strong_first], values[strong_first]
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([width], pa.int32()), pa.array([values.tobytes()])], ["ids", "width", "bytes"]
            )

        for key, vector in rows_of(batches):
            if key is None or vector is None or None in vector:
                continue
            scaled = np.floor(np.array(vector, np.float64) * 256)
            if np.isfinite(scaled).all():
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(key)
                rows.append(scaled.astype(np.int64))
                if len(ids) == size:
                    yield packed(len(vector))
        for width in list(held):
            yield packed(width)

    return run


class Shard:
    """Vectors with their values listed by component, and what bounds their scores."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.lists = np.ascontiguousarray(values.T)
        self.norms = np.linalg.norm(values.astype(np.float64), axis=1)

    def best(self, query: np.ndarray, own: int, k: int, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the ``k`` best vectors other than ``own``, ties to the smaller id, and how many were scored in full.

        Vectors that score less than ``floor`` are not needed and may be missing.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        strength = np.abs(query[order].astype(np.float64))
        # What is left of the query's length behind each component; a little more, so that rounding loses no vector.
        left = np.sqrt(np.append(np.cumsum((strength**2)[::-1])[::-1], 0.0)) + 1e-9 * np.linalg.norm(strength)

        def raised(floor: float, some: np.ndarray) -> float:
            scores = query @ self.lists[:, some[self.ids[some] != own]]
            return max(floor, float(np.partition(scores, -k)[-k])) if len(scores) >= k else floor

        floor = raised(floor, np.arange(min(FIRST_VECTORS, len(self.ids))))
        essential = int(np.argmax(left * self.norms.max(initial=0.0) < floor)) if left[-1] * self.norms.max(initial=0.0) < floor else len(order)
        near = np.flatnonzero(self.ids != own)
        part = (query[order[:essential]] @ self.lists[order[:essential]])[near]
        if len(near) > 2 * k:
            floor = raised(floor, near[np.argpartition(part, -2 * k)[-2 * k :]])
        steps = np.linspace(essential, len(order), PROBES + 1).astype(int)
        for start, end in zip(steps, steps[1:]):
            reach = part + left[start] * self.norms[near] >= floor
            near, part = near[reach], part[reach]
            probed = order[start:end]
            part = part + query[probed] @ self.lists[np.ix_(probed, near)]
        best = np.lexsort((self.ids[near], -part))[:k]
        return self.ids[near[best]], part[best], len(near)


def _searched(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k-th best scores that this task has reached for the queries of each block.
        floors: dict[int, np.ndarray] = {}
        for block, query_ids, query_bytes, ids, width, packed in rows_of(batches):
            ids, found = np.array(ids), []
            values = np.frombuffer(packed, np.int64).reshape(len(ids), width)
            queries = np.frombuffer(query_bytes, np.int64).reshape(len(query_ids), width)
            largest = max(1.0, float(np.abs(values).max(initial=0))) * max(1.0, float(np.abs(queries).max(initial=0))) * max(1, width)
            if largest >= 2.0**62:
                raise OverflowError("vector components are too large for exact scores")
            if largest < 2.0**52:  # exact in floating point, where products are fast
                values, queries = values.astype(np.float64), queries.astype(np.float64)
            shard = Shard(ids, values)
            reached = floors.setdefault(block, np.full(len(query_ids), -np.inf))
            for i, (own, query) in enumerate(zip(query_ids, queries, strict=True)):
                near, scores, _ = shard.best(query, own, k, reached[i])
                if len(scores) == k:
                    reached[i] = max(reached[i], float(scores[-1]))
                found.append((np.full(len(near), own), near, scores.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return run


def search_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors for each row that ``is_query`` names: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components x count as floor(256 * x); scores are exact inner products, ties
    go to the smaller id.  Vectors that are null, have no id, or hold null or
    non-finite components take no part; vectors are only compared with those of
    their own length.  Rows that repeat an id are candidates each for themselves,
    but not for that id.
    """
    columns = "ids array<long>, width int, bytes binary"
    narrow = vectors.select(F.col(id_column).cast("long"), F.col(vector_column))
    shards = staged(narrow.mapInArrow(_packed(SHARD_VECTORS), columns), "vector-shards")
    queries = vectors.where(is_query).select(F.col(id_column).cast("long"), F.col(vector_column))
    blocks = staged(queries.mapInArrow(_packed(BLOCK_QUERIES), columns), "query-blocks")
    numbered = blocks.select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"), "width", F.col("bytes").alias("query_bytes"))
    found = numbered.join(shards, "width").select("block", "query_ids", "query_bytes", "ids", "width", "bytes").mapInArrow(
        _searched(k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
