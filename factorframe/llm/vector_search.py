"""Exact search for the largest inner products with ball trees.

Candidates are dealt into shards, each searched through a ball tree.  No inner
product inside a ball exceeds that with its centre plus the query's length times
the radius, so balls are opened from the highest bound down and left closed when
the bound is below the query's current k-th score.  A first pass finds that score
for every query in one shard; all other shards start from it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.llm.vector_links import vector_matrix
from factorframe.session import cut_lineage

SHARD_ROWS = 8192
QUERIES_AT_ONCE = 8192
LEAF_ROWS = 128


class BallTree:
    """Nested balls around points; a ball's points lie side by side."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.centers, self.radii, self.spans, self.children = [], [], [], []
        self._grow(points, 0, len(points))
        self.points = points[self.order]
        self.centers, self.radii = np.array(self.centers), np.array(self.radii)

    def _grow(self, points: np.ndarray, start: int, end: int) -> int:
        inside = points[self.order[start:end]]
        center = inside.mean(axis=0)
        away = np.sqrt(((inside - center) ** 2).sum(axis=1))
        node = len(self.spans)
        self.centers.append(center)
        self.radii.append(away.max())
        self.spans.append((start, end))
        self.children.append(())
        if end - start > LEAF_ROWS and away.max() > 0:
            far = inside[np.argmax(away)]
            other = inside[np.argmax(((inside - far) ** 2).sum(axis=1))]
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][
                np.argpartition(inside @ (other - far), middle)]
            self.children[node] = (self._grow(points, start, start + middle),
                                   self._grow(points, start + middle, end))
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
               least: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each query the best ``k`` (score, -id) from ``least`` on, without
        the point that has the query's own id."""
        ids = ids[self.order]
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        bounds = queries @ self.centers.T + lengths[:, None] * self.radii
        bounds += 1e-9 * (1 + np.abs(bounds))
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        least = least.astype(np.float64)
        waiting = [(-bounds[:, 0].max(initial=-np.inf), 0)] if len(queries) else []
        while waiting:
            _, node = heapq.heappop(waiting)
            active = np.flatnonzero(bounds[:, node] >= least)
            if not len(active):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[active, child].max(), child))
                continue
            start, end = self.spans[node]
            scores = queries[active] @ self.points[start:end].T
            hits = (scores >= least[active, None]) & (ids[start:end] != own[active, None])
            for row in np.flatnonzero(hits.any(axis=1)):
                query, at = active[row], np.flatnonzero(hits[row])
                found = best[query] + list(zip(scores[row, at].astype(np.int64).tolist(),
                                               (-ids[start + at]).tolist()))
                best[query] = heapq.nlargest(k, found)
                if len(best[query]) == k:
                    least[query] = max(least[query], best[query][-1][0])
        return best


def _search_shards(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search ``shard`` and ``batch`` groups of points (``id``, ``vector``) for
    queries (the same, and ``least``)."""
    def search(group: pa.Table) -> pa.Table:
        asked = group["asked"].to_numpy(zero_copy_only=False)
        out: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
        if asked.any() and not asked.all():
            vectors, ids = vector_matrix(group["vector"]), group["id"].to_numpy()
            least = group["least"].to_numpy(zero_copy_only=False)[asked]
            best = BallTree(vectors[~asked]).search(ids[~asked], vectors[asked], ids[asked], k, least)
            for query, found in zip(ids[asked].tolist(), best):
                for score, negative in found:
                    out["query_id"].append(query)
                    out["vec_id"].append(-negative)
                    out["score"].append(score)
        return pa.table(out, schema=pa.schema({name: pa.int64() for name in out}))

    both = (points.select("shard", "batch", "id", "vector", F.lit(float("-inf")).alias("least"),
                          F.lit(False).alias("asked"))
            .unionByName(queries.select("shard", "batch", "id", "vector", "least",
                                        F.lit(True).alias("asked"))))
    return both.groupBy("shard", "batch").applyInArrow(
        search, "query_id long, vec_id long, score long")


def nearest(points: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` points with the largest inner product for every query.

    Both tables have ``vec_id`` and ``vector``, arrays of whole numbers of one
    length, whose products must stay below 2**53.  A point with the query's own
    ``vec_id`` is left out.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  Fewer points give fewer rows.
    """
    points = cut_lineage(points.select(F.col("vec_id").alias("id"), "vector"), "points")
    queries = cut_lineage(queries.select(F.col("vec_id").alias("id"), "vector"), "queries")
    shards = max(1, -(-points.count() // SHARD_ROWS))
    batches = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    batch = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(batches)).cast("int")
    sharded = points.withColumn("shard", home)
    first = cut_lineage(_search_shards(
        sharded.withColumn("batch", F.lit(0)),
        queries.withColumns({"shard": home, "batch": F.lit(0), "least": F.lit(float("-inf"))}), k),
        "first")
    reached = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")
                                                   .cast("double")).alias("reached"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != home)
    rest = _search_shards(
        sharded.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))),
        queries.join(reached, F.col("id") == F.col("query_id"), "left")
        .select("id", "vector", F.coalesce("reached", F.lit(float("-inf"))).alias("least"),
                batch.alias("batch"), F.explode(others).alias("shard")), k)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
