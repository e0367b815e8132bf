"""Exact nearest neighbours by inner product, with ball trees per shard.

Vectors are dealt into shards of bounded size, queries into blocks. A task holds
one shard as a ball tree against one block. It visits the tree's leaves in the
order of the largest inner product that their balls allow, and stops when that
bound falls below the query's current k-th best score. Each block first searches
one shard in full; the k-th scores found there are shared with the searches of
all other shards, which start from them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.components import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
_LEAF = 128
_LOW, _HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class BallTree:
    """Leaves of near points, each with its centre and radius."""

    def __init__(self, points: np.ndarray):
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            own = todo.pop()
            if len(own) <= _LEAF:
                leaves.append(own)
                continue
            # split at the median of the direction between two far points
            here = points[own]
            far = here[np.argmax(((here - here.mean(0)) ** 2).sum(1))]
            other = here[np.argmax(((here - far) ** 2).sum(1))]
            order = np.argsort(here @ (far - other), kind="stable")
            todo += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
        self.leaves = leaves
        self.centres = np.array([points[x].mean(0) for x in leaves])
        self.radii = np.array([((points[x] - c) ** 2).sum(1).max() ** 0.5 for x, c in zip(leaves, self.centres, strict=True)])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product of each query with any point of each leaf, rounding included."""
        length = (queries**2).sum(1) ** 0.5
        bound = queries @ self.centres.T + length[:, None] * self.radii
        return bound + 1e-9 * length[:, None] * ((self.centres**2).sum(1) ** 0.5 + self.radii) + 1


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; one that no long can hold is the nearest long."""
    score = queries @ vectors.T
    # where a sum might not fit, it is added up again in whole numbers of any length
    reach = [np.abs(x.astype(float)).max(axis=1, initial=0) for x in (queries, vectors)]
    for i, j in np.argwhere(np.outer(*reach) * queries.shape[1] >= 2.0**62):
        total = sum(a * b for a, b in zip(queries[i].tolist(), vectors[j].tolist(), strict=True))
        score[i, j] = min(max(total, _LOW + 1), _HIGH)
    return score


def search_shard(ids, vectors, query_ids, queries, least, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one shard for each query, none below the query's ``least`` score."""
    points, asked = vectors.astype(float), queries.astype(float)
    # products of small integers are exact in floating point, and faster
    exact = float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0)) * points.shape[1] < 2**53
    tree = BallTree(points)
    bounds = np.maximum(tree.bounds(asked), float(_LOW))
    order = np.argsort(-bounds, axis=1, kind="stable")
    n = len(queries)
    best_score = np.full((n, k), _LOW)
    best_id = np.full((n, k), np.iinfo(np.int64).max)
    floor = least.copy()
    active = np.arange(n)
    for step in range(len(tree.leaves)):
        leaf = order[active, step]
        active = active[bounds[active, leaf] >= floor[active]]
        if not len(active):
            break
        leaf = order[active, step]
        for one in np.unique(leaf):
            own, rows = tree.leaves[one], active[leaf == one]
            score = np.rint(asked[rows] @ points[own].T).astype(np.int64) if exact else inner_products(queries[rows], vectors[own])
            score = np.where(ids[own][None, :] == query_ids[rows][:, None], _LOW, score)
            all_scores = np.concatenate([best_score[rows], score], axis=1)
            all_ids = np.concatenate([best_id[rows], np.broadcast_to(ids[own], score.shape)], axis=1)
            top = np.lexsort((all_ids, -np.maximum(all_scores, _LOW + 1)), axis=1)[:, :k]
            best_score[rows] = np.take_along_axis(all_scores, top, 1)
            best_id[rows] = np.take_along_axis(all_ids, top, 1)
            floor[rows] = np.maximum(floor[rows], best_score[rows, -1])
    query, place = np.nonzero((best_score > _LOW) & (best_score >= least[:, None]))
    return query_ids[query], best_id[query, place], best_score[query, place]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _searching(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return _RESULT.empty_table()
        found = search_shard(
            vectors["vec_id"].to_numpy(),
            _matrix(vectors["parts"]),
            queries["query_id"].to_numpy(),
            _matrix(queries["parts"]),
            queries["least"].to_numpy(),
            k,
        )
        return pa.table(list(found), schema=_RESULT)

    return search


def top_inner_products(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    Components are turned into ``floor(scale * x)`` first, so scores are exact
    integers. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id, and a row is no neighbour of itself. Rows take no
    part if the id or vector is null, the vector is empty, or a component is null
    or not finite. A scaled component or a score that no long can hold counts as
    the nearest long. Vectors are compared
    with those of equal length. Rows that share an id count as one, that with the
    smallest vector. With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.when(usable & (F.size(vector_col) > 0), F.transform(wide, lambda x: F.floor(x * scale).cast("long")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), parts.alias("parts"), is_query.alias("asked"))
    rows = rows.filter("vec_id is not null and parts is not null").groupBy("vec_id").agg(
        F.min("parts").alias("parts"), F.max("asked").alias("asked")
    )
    rows = stored(rows.withColumn("size", F.size("parts")), "vectors")

    # of equal vectors only the smallest ids can be among the best, one more than k as a query skips itself
    copies = Window.partitionBy("parts").orderBy("vec_id")
    kept = stored(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1), "distinct_vectors")
    n = kept.count()
    shards = n // SHARD_VECTORS + 1
    blocks = rows.filter("asked").count() // BLOCK_QUERIES + 1
    kept = kept.select("size", "vec_id", "parts", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    asked = rows.filter("asked").select(
        "size", F.col("vec_id").alias("query_id"), "parts", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    )
    home = F.pmod(F.col("block"), F.lit(shards))
    keys = ["size", "shard", "block"]
    pairing = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def searched(held: DataFrame, queries: DataFrame) -> DataFrame:
        return held.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_searching(k), "query_id long, vec_id long, score long")

    held = kept.withColumn("block", pairing)
    first = stored(searched(held.filter(F.col("shard") == home), asked.withColumn("shard", home).withColumn("least", F.lit(_LOW + 1))), "home")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home)
    sharing = asked.join(kth, "query_id", "left").withColumn("least", F.coalesce("kth", F.lit(_LOW + 1)))
    rest = searched(held.filter(F.col("shard") != home), sharing.withColumn("shard", F.explode(others)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
