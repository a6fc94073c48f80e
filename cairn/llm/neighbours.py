"""Nearest neighbours by vantage-point trees, one tree a shard of vectors.

Every shard is searched for every query. A node of the tree splits its vectors by their distance from one of them; the
triangle inequality tells which half can't hold a nearer vector than those found. `reach` scales how far a half must be
to be skipped: 1 gives exact results, less is faster and may miss some.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.shared import salt

LEAF = 128
QUERIES_AT_ONCE = 64
FOUND = "query_id long, vec_id long, score double"


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((queries[:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))


class VantageTree:
    """Vectors (double, one a row) with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        centre = self.vectors[rows[:1]]
        apart = np.concatenate([distances(centre, self.vectors[rows[at:at + 4096]])[0] for at in range(0, len(rows), 4096)])
        half = len(rows) // 2
        order = np.argpartition(apart, half)
        near, far = order[:half], order[half:]
        return centre, apart[near].max(), apart[far].min(), self._node(rows[near]), self._node(rows[far])

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the `count` nearest vectors of each query but itself; missing ones are infinitely far."""
        best = np.full((len(ids), count), np.inf)
        found = np.full((len(ids), count), np.iinfo(np.int64).max)

        def visit(node, at: np.ndarray) -> None:
            if not len(at):
                return
            if isinstance(node, np.ndarray):
                other = np.broadcast_to(self.ids[node], (len(at), len(node)))
                apart = np.where(other == ids[at, None], np.inf, distances(queries[at], self.vectors[node]))
                apart, other = np.hstack([best[at], apart]), np.hstack([found[at], other])
                order = np.lexsort((other, apart))[:, :count]
                best[at], found[at] = np.take_along_axis(apart, order, 1), np.take_along_axis(other, order, 1)
                return
            centre, inner, outer, near, far = node
            apart = distances(queries[at], centre)[:, 0]
            inside = apart < (inner + outer) / 2
            slack = 1e-9 * (1 + apart)
            visit(near, at[inside])
            visit(far, at[inside & (outer - apart <= reach * best[at, -1] + slack)])
            visit(far, at[~inside])
            visit(near, at[~inside & (apart - inner <= reach * best[at, -1] + slack)])

        visit(self.root, np.arange(len(ids)))
        return found, best


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, reach: float = 1.0,
            shard_size: int = 16_384) -> DataFrame:
    """The `count` nearest of all vectors to each query by Euclidean distance, but not the query's own id.

    Both tables have vec_id and embedding. Vectors that are null, all zero, or hold null or non-finite components take
    no part. Returns query_id, rank (from 1, nearest first, ties to the smaller id), vec_id and score, the distance.
    """
    def usable(table: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (table.where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
                .select("vec_id", numbers.alias("embedding")))

    shards = max(1, -(-vectors.count() // shard_size))
    stored = usable(vectors).select(salt("vec_id", into=shards).alias("shard"), F.lit(0).alias("asks"), "*")
    asking = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1), "*")

    def search(batches):
        shard, parts, tree = None, [], None
        for batch in batches:
            whose, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy()
            ids, lists = batch.column("vec_id").to_numpy(), batch.column("embedding")
            cuts = np.flatnonzero((np.diff(whose) != 0) | (np.diff(asks) != 0)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(whose)]):
                if first == last:
                    continue
                if whose[first] != shard:
                    shard, parts, tree = whose[first], [], None
                matrix = lists.slice(first, last - first).flatten().to_numpy().reshape(last - first, -1)
                if not asks[first]:
                    parts.append((ids[first:last].copy(), matrix.copy()))
                    continue
                if tree is None and parts:
                    tree = VantageTree(*(np.concatenate(x) for x in zip(*parts)))
                for at in range(first, last if tree else first, QUERIES_AT_ONCE):
                    own = ids[at:min(last, at + QUERIES_AT_ONCE)]
                    found, apart = tree.search(own, matrix[at - first:at - first + len(own)], count, reach)
                    there = np.isfinite(apart)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.broadcast_to(own[:, None], found.shape)[there]), pa.array(found[there]),
                         pa.array(apart[there])], names=["query_id", "vec_id", "score"])

    found = (stored.union(asking).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(search, FOUND))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
