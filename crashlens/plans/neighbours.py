"""Nearest-neighbour voting for crashes missing borough or zip code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import join_many_to_one
from crashlens.operators.spatial import nearest_neighbours, task_count, vote
from crashlens.plans.crash_cleaning import geo_valid
from crashlens.sources.feeds import current_crashes

VOTED = ("borough", "zip_code")
# Crashes that one task joins to their votes, on average: lists of labels compress well
# in a shuffle and take many times that size in memory.
TASK_CRASHES = 50_000


def knn_borough_vote(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every geo-valid crash missing borough or zip: the vote of its k nearest geo-valid crashes."""
    kept = geo_valid(current_crashes(spark, data_dir)).select(
        "collision_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *VOTED
    )
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in VOTED]))
    targets = kept.select("collision_id", "lat", "lon", missing.alias("_missing")).filter(F.size("_missing") > 0)
    tasks = task_count(spark, targets.count(), TASK_CRASHES)
    neigh = nearest_neighbours(kept, targets, k).repartition(tasks, "t_lat", "t_lon")
    votes = vote(neigh, list(VOTED), ["t_lat", "t_lon"]).withColumnsRenamed({"t_lat": "lat", "t_lon": "lon"})
    joined = join_many_to_one(targets, votes, ["lat", "lon"], "inner", tasks=tasks)
    wanted = F.filter("votes", lambda v: F.array_contains(F.col("_missing"), v["column_name"]))
    out = joined.select("collision_id", "mean_km", "neighbour_km", F.explode(wanted).alias("v"))
    return out.select("collision_id", "v.column_name", "v.predicted", "v.confidence", "mean_km", "v.neighbour_labels", "neighbour_km")


def knn_vote_quality(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Per voted column: predictions, mean confidence and distance, and confident predictions."""
    v = knn_borough_vote(spark, data_dir)
    agg = v.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("mean_km").alias("mean_km"),
        F.count_if(F.col("confidence") > threshold).alias("confident"),
    )
    return agg.select(
        "column_name",
        "predictions",
        "mean_confidence",
        "mean_km",
        "confident",
        (F.col("confident") * 100.0 / F.col("predictions")).alias("confident_pct"),
        (F.col("mean_confidence") > threshold).alias("passes"),
    )
