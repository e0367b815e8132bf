"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    A small table read from a few files arrives as one or two partitions;
    before a compute-heavy step (a broadcast condition join, a distance
    join) that would leave most cores idle. Large inputs already have enough
    partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * factor)
