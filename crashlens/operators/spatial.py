"""Exact k-nearest-neighbour search by great-circle distance, as grid-cell equi-joins.

No spatial index is built on the driver. Points are bucketed into square
cells of ``d`` degrees; each target joins the candidates of its 3 x 3 block
of cells (an equi-join on the cell key), distances are computed and the k
nearest kept with a ranking window per target. Any point outside the block
is at least ``R * asin(cos(max |lat|) * sin(d))`` km away, so a target whose
k-th distance is below that bound is final. The rest go to the next round
with twice the cell size; once a block spans the whole extent every target
is final. Each round's results are written to the shared folder, which cuts
the lineage between rounds.

Two reductions keep the join small and balanced:

* targets are solved once per distinct coordinate;
* at one exact coordinate only the k lowest ids can ever be chosen (they are
  equally far from any target and ties go to the lower id), so each
  coordinate keeps at most k candidates. A ``row_number() <= k`` window lets
  Spark cut each coordinate to k rows inside every task before the shuffle,
  so a fallback point holding a large share of all rows stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from crashlens.session import scratch_dir

# Average number of candidate coordinates wanted in one 3 x 3 block at the start.
BLOCK_TARGET = 40
# Targets whose distances one task computes, on average.
TASK_TARGETS = 5_000


def capped_candidates(points: DataFrame, k: int, key: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """At most k rows per exact coordinate: those with the lowest ``key``."""
    w = Window.partitionBy(lat, lon).orderBy(key)
    return points.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def task_count(spark: SparkSession, rows: int, task_rows: int) -> int:
    """Partitions for a heavy step over ``rows``: at most ``task_rows`` in each on average, and never less
    than the session's shuffle width or two per core."""
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return max(least, math.ceil(rows / task_rows))


def _written(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def nearest_neighbours(points: DataFrame, targets: DataFrame, k: int = 10, key: str = "collision_id") -> DataFrame:
    """For each distinct target coordinate (``lat``, ``lon``): its k nearest points.

    ``points`` has ``key``, ``lat``, ``lon`` and any payload columns. Distance
    is haversine km rounded to 9 decimals; ties go to the lower ``key``.
    Returns ``t_lat``, ``t_lon``, ``rank`` (1..k), ``dist_km``, ``key`` and the
    payload columns.
    """
    payload = [c for c in points.columns if c not in (key, "lat", "lon")]
    cand = _written(capped_candidates(points, k, key), "knn_candidates")
    todo = _written(targets.select("lat", "lon").distinct(), "knn_targets")
    ext = cand.agg(
        F.min("lat").alias("a"), F.max("lat").alias("b"), F.min("lon").alias("c"), F.max("lon").alias("d"), F.count(F.lit(1)).alias("n")
    ).crossJoin(todo.agg(F.max(F.abs("lat")).alias("t"), F.count(F.lit(1)).alias("m"))).collect()[0]
    if ext["n"] == 0:
        return cand.limit(0).select(
            F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), F.lit(0).alias("rank"), F.lit(0.0).alias("dist_km"), key, *payload
        )
    span = max(ext["b"] - ext["a"], ext["d"] - ext["c"], 1e-6)
    cell = max(span * math.sqrt(BLOCK_TARGET / (9.0 * max(ext["n"], 1))), 1e-6)
    results = []
    remaining = ext["m"]
    # Targets only leave the set, so the first round's largest |lat| bounds every round.
    max_abs_lat = ext["t"] if ext["t"] is not None else 0.0
    while remaining > 0:
        covers = cell >= span
        bound = EARTH_RADIUS_KM * math.asin(min(1.0, math.cos(math.radians(min(max_abs_lat, 89.9))) * math.sin(math.radians(min(cell, 90.0)))))
        cells = cand.withColumns({"_ci": F.floor(F.col("lat") / cell), "_cj": F.floor(F.col("lon") / cell)})
        offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        blocks = todo.select(
            F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), F.explode(offsets).alias("o")
        ).select(
            "t_lat",
            "t_lon",
            (F.floor(F.col("t_lat") / cell) + F.col("o.di")).alias("_ci"),
            (F.floor(F.col("t_lon") / cell) + F.col("o.dj")).alias("_cj"),
        )
        # The join inputs are small but their product is not: an explicit
        # partition count keeps adaptive execution from folding the distance
        # computation into a single task.
        width = task_count(todo.sparkSession, remaining, TASK_TARGETS)
        pairs = blocks.repartition(width, "_ci", "_cj").join(cells.repartition(width, "_ci", "_cj"), ["_ci", "_cj"])
        pairs = pairs.withColumn("dist_km", F.round(haversine_km("t_lat", "t_lon", "lat", "lon"), 9))
        w = Window.partitionBy("t_lat", "t_lon").orderBy("dist_km", key)
        # Each task cuts its pairs to k per target before the only shuffle after the join.
        ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        ranked = _written(ranked.select("t_lat", "t_lon", "rank", "dist_km", key, *payload), "knn_round")
        per_target = ranked.groupBy("t_lat", "t_lon").agg(F.count(F.lit(1)).alias("_found"), F.max("dist_km").alias("_kth"))
        final = per_target.filter(
            F.lit(covers) | ((F.col("_found") == F.lit(min(k, ext["n"]))) & (F.col("_kth") + 1e-9 < F.lit(bound)))
        ).select("t_lat", "t_lon")
        results.append(ranked.join(final, ["t_lat", "t_lon"], "left_semi"))
        todo = _written(
            todo.join(final.select(F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon")), ["lat", "lon"], "left_anti"),
            "knn_targets",
        )
        remaining = todo.count()
        cell *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def vote(neighbours: DataFrame, labels: list[str], group: list[str]) -> DataFrame:
    """Majority among neighbours for each of the columns ``labels`` (ties: the label voted first).

    Returns one row per group: ``mean_km`` over all neighbours, the ordered
    ``neighbour_km``, and ``votes``, an array with ``column_name``, ``predicted``,
    ``confidence`` (winning votes / voting neighbours) and the ordered
    ``neighbour_labels`` (nulls kept) of every column that some neighbour knows.

    A group has few neighbours, so they are gathered once and counted in place.
    """
    gathered = neighbours.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("rank", "dist_km", *labels))).alias("_n"), F.avg("dist_km").alias("mean_km")
    )

    def counted(label: str) -> Column:
        own = F.transform("_n", lambda x: x[label])
        known = F.array_compact(own)
        distinct = F.array_distinct(known)
        counts = F.transform(distinct, lambda x: F.size(F.filter(known, lambda y: y == x)))
        first_best = F.array_position(counts, F.array_max(counts)).cast("int")
        result = F.struct(
            F.lit(label).alias("column_name"),
            F.try_element_at(distinct, first_best).alias("predicted"),
            (F.array_max(counts) / F.size(known)).alias("confidence"),
            own.alias("neighbour_labels"),
        )
        return F.when(F.size(known) > 0, result)

    votes = F.array_compact(F.array(*[counted(c) for c in labels]))
    return gathered.select(*group, "mean_km", F.transform("_n", lambda x: x["dist_km"]).alias("neighbour_km"), votes.alias("votes"))
