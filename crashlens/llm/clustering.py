"""Vectors clustered around centroids, with exact integer distances.

The centroids stand in a vantage-point tree, which is rebuilt and broadcast in
every round. Each node measures the distance to one of its centroids and parts
the others by their distance from that one. A vector visits nodes in the order
of the least distance they allow, and stops when none can hold a centroid as
near as the best one found. Nodes that could hold an equally near one are
visited too, as ties go to the centroid of smaller number.
"""

from __future__ import annotations

import decimal
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import stored

_LEAF = 4
#: Up to this magnitude of the components, squared distances in 512 dimensions fit 64 bits.
_SMALL = 1 << 26
_LONG = 1 << 63
_SUMS = pa.schema([("cluster", pa.int32()), ("size", pa.int64()), ("sums", pa.list_(pa.decimal128(38, 0)))])
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole(values: np.ndarray) -> np.ndarray:
    """Whole numbers as 64-bit integers, or as Python's own if squares could overflow."""
    if np.abs(values).max(initial=0) <= _SMALL:
        return values.astype(np.int64)
    return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)


class VantageTree:
    """Centroids by their distance from vantage points."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = whole(np.array(centroids, object))
        self.nodes: list = []
        self._add(np.arange(len(centroids)))

    def _add(self, own: np.ndarray) -> int:
        """Add a node for the centroids ``own``: those it measures, and its children with their nearest and farthest distance."""
        number = len(self.nodes)
        self.nodes.append((own, []))
        if len(own) > _LEAF:
            rest = own[1:]
            away = _root(self._squares(self.centroids[rest], own[0]))
            halves = np.array_split(np.argsort(away, kind="stable"), 2)
            self.nodes[number] = own[:1], [(self._add(np.sort(rest[x])), away[x].min(), away[x].max()) for x in halves]
        return number

    def _squares(self, vectors: np.ndarray, centroid: int) -> np.ndarray:
        apart = vectors - self.centroids[centroid]
        return (apart * apart).sum(1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector."""
        if vectors.dtype == object or self.centroids.dtype == object:
            vectors = vectors.astype(object)
        n = len(vectors)
        best, number, reach = np.zeros(n, vectors.dtype), np.full(n, len(self.centroids)), np.full(n, np.inf)
        waiting = np.full((n, len(self.nodes)), np.inf)
        waiting[:, 0] = 0
        active = np.arange(n)
        while len(active):
            node = waiting[active].argmin(1)
            least = waiting[active, node]
            open_ = np.isfinite(least) & (least <= reach[active])
            active, node = active[open_], node[open_]
            for one in np.unique(node):
                rows = active[node == one]
                waiting[rows, one] = np.inf
                measured, children = self.nodes[one]
                for centroid in measured:
                    squares = self._squares(vectors[rows], centroid)
                    tie = (squares == best[rows]) & (centroid < number[rows])
                    nearer = (~np.isfinite(reach[rows]) | (squares < best[rows]) | tie).astype(bool)
                    better = rows[nearer]
                    best[better], number[better] = squares[nearer], centroid
                    reach[better] = _root(best[better])
                for child, low, high in children:
                    # children hang on nodes that measure one centroid only
                    away = _root(squares)
                    waiting[rows, child] = np.maximum(np.maximum(low - away, away - high) - 1e-9 * (away + high), 0)
        return number, best


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return whole(batch.column("parts").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))


def _new_centroids(vectors: DataFrame, old: list[list[int]]) -> list[list[int]]:
    """The mean of the vectors nearest to each old centroid, rounded down; one without vectors stays."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(old))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(old), np.int64), np.zeros((len(old), len(old[0])), object)
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch)
                cluster, _ = tree.value.nearest(own)
                sizes += np.bincount(cluster, minlength=len(old))
                for one in np.unique(cluster):
                    sums[one] += own[cluster == one].sum(0).astype(object)
        some = np.flatnonzero(sizes)
        totals = [[decimal.Decimal(int(x)) for x in sums[i]] for i in some]
        yield pa.record_batch([pa.array(some, pa.int32()), pa.array(sizes[some]), pa.array(totals, _SUMS.field("sums").type)], schema=_SUMS)

    parts = vectors.select("parts").mapInArrow(summed, "cluster int, size long, sums array<decimal(38,0)>")
    by_place = parts.select("cluster", "size", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
    new = [list(x) for x in old]
    for row in by_place.agg(F.sum("size").alias("size"), F.sum("part").alias("total")).collect():
        new[row["cluster"]][row["place"]] = int(row["total"]) // row["size"]
    tree.unpersist()
    return new


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of every vector after ``rounds`` of moving ``k`` centroids to the mean of their vectors.

    Components are turned into ``floor(scale * x)``, so that all sums and
    distances are exact and do not depend on how the rows are spread. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``. Means are
    rounded down, and a centroid without vectors stays where it is.

    Returns ``vec_id``, ``cluster`` (from 0), ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (its sum over the cluster and over all)
    and ``centroid_sha256`` (of the final centroid's components, joined by
    commas). Vectors take no part if they are null, of another length than
    ``size``, or hold a component that is null, not finite or too large for a
    long after scaling. Every row counts, also repeated ones and those without
    an id, which are the last to become first centroids. Distances and sums that
    do not fit a long are null. With fewer than ``k`` vectors each starts a
    cluster; without any the result is empty.
    """
    spark = vectors.sparkSession
    wide = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fits = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float(_LONG)))
    usable = F.coalesce((F.size(vector_col) == size) & fits, F.lit(False))
    kept = vectors.filter(usable).select(F.col(id_col).cast("long").alias("vec_id"), wide.alias("parts"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = [[int(x) for x in row["parts"]] for row in kept.orderBy(drawn.asc_nulls_last(), "parts").limit(k).collect()]
    if not centroids:
        return spark.createDataFrame([], _RESULT)
    for _ in range(rounds):
        centroids = _new_centroids(kept, centroids)
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, squares = tree.value.nearest(_matrix(batch))
                distance = pa.array([x if x < _LONG else None for x in squares.tolist()], pa.int64())
                yield pa.record_batch([batch.column("vec_id"), pa.array(cluster, pa.int32()), distance], ["vec_id", "cluster", "distance"])

    rows = stored(kept.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clustered_vectors")
    tree.unpersist()
    whole_sum = F.sum(F.col("distance").cast("decimal(38,0)"))
    complete = F.count("distance") == F.count(F.lit(1))
    sums = {r["cluster"]: r["total"] for r in rows.groupBy("cluster").agg(F.when(complete, whole_sum).alias("total")).collect()}
    every = None if None in sums.values() else sum(map(int, sums.values()))
    clusters = [
        (i, _long(total), _long(every), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()) for i, total in sums.items()
    ]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def _long(total) -> int | None:
    return int(total) if total is not None and total < _LONG else None
