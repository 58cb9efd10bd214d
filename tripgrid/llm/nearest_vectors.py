"""Approximate search for the largest inner products with a hash-prefix forest.

Each tree is a sorted array of long hash strings, one bit per random hyperplane. A query descends to its longest
matching prefix in every tree, then all trees ascend together, one bit at a time, until enough vectors share a prefix
with it; these are scored exactly. Vectors are first placed on a sphere, one dimension up, where a large inner product
is a small angle. Copies of a vector take part once, with the smallest ids that a result can need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.llm.tables import read_table, saved

TREES, BITS = 32, 32
#: Trees ascend until the matches of all trees together are this many times the vectors of a shard. Measured recall
#: at 20 neighbours is above 0.9 on vectors that hardly cluster, the hardest case.
MATCHES = 1.0
#: Vectors in a shard, each with a forest of its own, and queries that visit it at once.
SHARD, QUERIES = 20_000, 4_096


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns id and vector (doubles) of rows with a vector that is not zero and has only finite components."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), values.alias("vector")).where(F.col("vector").isNotNull() & F.col("id").isNotNull())
    return rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)).distinct()


class Forest:
    """Sorted hash strings of some unit vectors, in several trees."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        self.center = points.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((points.shape[1], TREES * BITS))
        codes = self._codes(points)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, points: np.ndarray) -> np.ndarray:
        bits = ((points - self.center) @ self.planes > 0).reshape(len(points), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, enough: float) -> list[np.ndarray]:
        """For each query, the points that share a prefix with it at the longest length that matches enough."""
        codes = self._codes(queries)
        low, high = np.zeros((TREES, len(queries)), np.int64), np.zeros((TREES, len(queries)), np.int64)
        climbing = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            for tree in range(TREES):
                prefix = (codes[tree, climbing] >> (BITS - length)) << (BITS - length)
                low[tree, climbing] = np.searchsorted(self.sorted[tree], prefix)
                high[tree, climbing] = np.searchsorted(self.sorted[tree], prefix + (1 << (BITS - length)))
            climbing = climbing[(high - low)[:, climbing].sum(axis=0) < enough]
            if not len(climbing):
                break
        found = []
        for query in range(len(queries)):
            near = np.zeros(self.order.shape[1], bool)
            for tree in range(TREES):
                near[self.order[tree, low[tree, query] : high[tree, query]]] = True
            found.append(np.flatnonzero(near))
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product found for each query, by columns query_id, rank, vec_id and score.

    queries has the columns of vectors. A row is no neighbour of the query with its id; equal scores go by the smaller
    id. Null and zero vectors, and those with null or non-finite components, take no part; neither do vectors of
    another length than the query's. Repeated rows count once.
    """
    rows = saved(usable_vectors(vectors, key, vector))
    first = Window.partitionBy("vector").orderBy("id")
    copies = rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
    points = saved(copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    total, longest = points.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not total:
        return rows.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    shards = -(-total // SHARD)
    asked = saved(usable_vectors(queries, key, vector))
    blocks = -(-asked.count() // QUERIES) or 1

    def search(part: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        sizes = pc.list_value_length(part["vector"]).to_numpy()
        asks = part["asks"].to_numpy()
        for size in np.unique(sizes[asks]):
            own, points = (np.flatnonzero((sizes == size) & side) for side in (asks, ~asks))
            if len(points):
                flat = [pc.list_flatten(part["vector"].take(at)).to_numpy().reshape(-1, size) for at in (own, points)]
                _search_block(part["ids"].take(own).to_pylist(), flat[0], part["ids"].take(points).to_pylist(), flat[1], longest, k, out)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    data = points.select("ids", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), every(blocks, "block"))
    asked = asked.select(F.array("id").alias("ids"), "vector", F.lit(True).alias("asks"), every(shards, "shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    found = data.unionByName(asked).groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(query_ids: list, queries: np.ndarray, ids: list, points: np.ndarray, longest: float, k: int, out: dict[str, list]) -> None:
    """Add the k best rows of one shard for each query to out."""
    lift = np.sqrt(np.maximum(1 - (points**2).sum(axis=1) / longest, 0))
    forest = Forest(np.column_stack([points / np.sqrt(longest), lift]))
    sphere = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
    enough = max(MATCHES * len(points), 10 * k * TREES)
    for start in range(0, len(queries), 256):
        for query, near in enumerate(forest.candidates(sphere[start : start + 256], min(enough, TREES * len(points))), start):
            scores = np.einsum("ij,j->i", points[near], queries[query])
            if len(near) > k + 1:
                top = scores >= np.partition(scores, -k - 1)[-k - 1]
                near, scores = near[top], scores[top]
            own = query_ids[query][0]
            best = sorted((-score, i) for at, score in zip(near, scores.tolist(), strict=True) for i in ids[at] if i != own)[:k]
            out["query_id"] += [own] * len(best)
            out["vec_id"] += [i for _, i in best]
            out["score"] += [-score for score, _ in best]


def neighbours_of_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
