"""Descriptive statistics on value counts.

Most statistics here are computed from a ``(group, value, count)`` table made
by one partial-aggregated ``groupBy``. Casualty counters and ages take few
distinct values, so that table is tiny next to the rows, and quantiles,
moments, fences, whiskers and outliers all follow from it without joining
anything back to the raw rows. Quantiles interpolate linearly between order
statistics at position ``q * (n - 1)`` (Spark's exact ``percentile`` with a
frequency argument).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: list[str], name: str = "column_name") -> DataFrame:
    """``(name, value)`` rows of the non-null, non-NaN values of ``cols``, as double."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.*")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(df: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """``(groups..., value, n)``: how often each value occurs per group."""
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))


def quantiles_from_counts(
    counts: DataFrame, groups: list[str], probs: list[float], value: str = "value", prefix: str = "q"
) -> DataFrame:
    """Exact, linearly interpolated quantiles per group from a value-count table."""
    agg = counts.groupBy(*groups).agg(
        F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs]), F.col("n")).alias("_qs")
    )
    return agg.select(*groups, *[F.col("_qs")[i].alias(f"{prefix}{i}") for i in range(len(probs))])


def moments_from_counts(counts: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """n, mean, sample std and sample-adjusted skewness per group from a value-count table."""
    base = counts.groupBy(*groups).agg(
        F.sum("n").alias("n"),
        (F.sum(F.col(value) * F.col("n")) / F.sum("n")).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    cm = counts.join(base.select(*groups, F.col("mean").alias("_mean")), groups) if groups else counts.crossJoin(
        base.select(F.col("mean").alias("_mean"))
    )
    dev = F.col(value) - F.col("_mean")
    central = cm.groupBy(*groups).agg(
        F.sum(F.col("n") * dev * dev).alias("_m2s"),
        F.sum(F.col("n") * dev * dev * dev).alias("_m3s"),
    )
    out = base.join(central, groups) if groups else base.crossJoin(central)
    n = F.col("n").cast("double")
    m2 = F.col("_m2s") / n
    m3 = F.col("_m3s") / n
    std = F.when(n >= 2, F.sqrt(F.col("_m2s") / (n - 1)))
    skew = F.when(n < 3, F.lit(None).cast("double")).when(m2 == 0, F.lit(0.0)).otherwise(
        m3 / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2)
    )
    return out.select(*groups, "n", "mean", std.alias("std"), skew.alias("skewness"), "min", "max")


def box_stats_from_counts(counts: DataFrame, groups: list[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within k IQR of the quartiles), outliers and n per group."""
    q = quantiles_from_counts(counts, groups, [0.25, 0.5, 0.75], value)
    q = q.select(*groups, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    j = counts.join(q, groups)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - k * iqr, F.col("q3") + k * iqr
    v = F.col(value)
    return j.groupBy(*groups, "q1", "median", "q3").agg(
        F.sum("n").alias("n"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("n"))), F.lit(0)).alias("outliers"),
    )


def iqr_fences(counts: DataFrame, groups: list[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """q1, q3, iqr, lower and upper fences, and the count strictly outside them, per group."""
    q = quantiles_from_counts(counts, groups, [0.25, 0.75], value)
    q = q.select(*groups, F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"lower": F.col("q1") - k * F.col("iqr"), "upper": F.col("q3") + k * F.col("iqr")}
    )
    j = counts.join(q, groups) if groups else counts.crossJoin(q)
    v = F.col(value)
    outside = (v < F.col("lower")) | (v > F.col("upper"))
    return j.groupBy(*groups, "q1", "q3", "iqr", "lower", "upper").agg(
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).alias("outliers"),
    )


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined (never an error)."""
    sxx, syy, sxy = F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x)), F.regr_sxy(F.col(y), F.col(x))
    return F.when((F.regr_count(F.col(y), F.col(x)) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x, y, pairs, correlation) for every ordered pair of ``cols`` in one aggregation."""
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            aggs.append(F.regr_count(F.col(y), F.col(x)).alias(f"n__{i}__{cols.index(y)}"))
            aggs.append(pearson(x, y).alias(f"r__{i}__{cols.index(y)}"))
    row = df.agg(*aggs)
    entries = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if i <= j else (j, i)
            entries.append(
                F.struct(
                    F.lit(x).alias("x"),
                    F.lit(y).alias("y"),
                    F.col(f"n__{a}__{b}").alias("pairs"),
                    F.col(f"r__{a}__{b}").alias("correlation"),
                )
            )
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Bin 0..bins-1 of ``value`` over [low, high], the last bin closed; null outside."""
    b = F.floor((value - F.lit(low)) * F.lit(bins) / F.lit(high - low)).cast("int")
    return F.when(value.between(low, high), F.least(b, F.lit(bins - 1)))


def histogram(df: DataFrame, value: str, low: float, high: float, bins: int, groups: list[str] | None = None):
    """Equal-width counts per group for every bin, empty bins 0.

    ``groups`` columns name the grouping; the bin grid is crossed with the
    observed groups only after aggregation, so the cross product has
    ``groups x bins`` rows, never one per input row.
    """
    groups = list(groups or [])
    width = (high - low) / bins
    counted = (
        df.withColumn("bin", equal_width_bin(F.col(value).cast("double"), low, high, bins))
        .filter(F.col("bin").isNotNull())
        .groupBy(*groups, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if groups:
        grid = df.select(*groups).distinct().crossJoin(F.broadcast(grid))
    out = grid.join(counted, [*groups, "bin"], "left").fillna(0, subset=["count"])
    return out.withColumns(
        {"bin_start": F.lit(low) + F.col("bin") * F.lit(width), "bin_end": F.lit(low) + (F.col("bin") + 1) * F.lit(width)}
    )


def gaussian_kde(counts: DataFrame, groups: list[str], points: int = 100, value: str = "value") -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced x from the group's min to max.

    Bandwidth is Scott's rule ``s * n^(-1/5)`` with the sample standard
    deviation. Groups with fewer than 2 values or s = 0 are left out. Works on
    a value-count table, so the grid is crossed with distinct values only.
    """
    m = moments_from_counts(counts, groups, value).filter((F.col("n") >= 2) & (F.col("std") > 0))
    m = m.withColumn("bandwidth", F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("max") - F.col("min")) / F.lit(points - 1)
    grid = m.select(*groups, "n", "min", "max", "bandwidth", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn(
        "x", F.when(F.col("point") == points - 1, F.col("max")).otherwise(F.col("min") + F.col("point") * step)
    )
    z = (F.col("x") - F.col(value)) / F.col("bandwidth")
    pdf = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    j = grid.join(counts.withColumnRenamed("n", "n_v"), groups)
    return j.groupBy(*groups, "point", "x", "bandwidth", "n").agg(F.sum(F.col("n_v") * pdf).alias("_s")).select(
        *groups,
        F.col("point").cast("int").alias("point"),
        "x",
        "bandwidth",
        (F.col("_s") / (F.col("n") * F.col("bandwidth"))).alias("density"),
    )
