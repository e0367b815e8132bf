"""Random imputation from observed distributions, repeatable on any layout.

Each missing value is drawn independently from the known values of its group
(or of the whole column), each value with probability equal to its share of
the donors. The draw for a row is a pure function of (seed, column, row key),
so it does not depend on partitioning or task order.

Method, all in Spark:

1. Count donors per (column, group, value) in one partial-aggregated pass and
   give each value an interval ``[lo, hi)`` of its group's ``total`` by a
   running sum over the sorted values (a window over aggregated counts, not
   over rows).
2. A row's uniform number ``u`` in [0, 1) comes from a 64-bit hash of
   (seed, column, key); its position is ``floor(u * total)``.
3. Intervals are spread over ``BUCKETS`` buckets of ``u`` per group and rows
   join on (group, bucket): an equi-join instead of a range join, with the
   rows of a big group spread evenly over the buckets. The join condition
   ``lo <= position < hi`` picks the one interval that holds the row.

The interval table is written to the shared checkpoint folder once and its size is
checked; below ``BROADCAST_INTERVAL_ROWS`` it is broadcast, so the large
table is never shuffled for a draw; above it the join shuffles on
(group, bucket), which stays balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.draws import seeded_hash
from crashlens.session import scratch_dir

BUCKETS = 1024
BROADCAST_INTERVAL_ROWS = 2_000_000
_TWO53 = 2**53


def donor_intervals(df: DataFrame, cols: list[str], groups: list[str]) -> DataFrame:
    """Per (column, group, value): the value's interval [lo, hi) of the group's donor count, per bucket.

    Values keep their type when one column is given; several columns are
    combined as text.
    """
    many = len(cols) > 1
    entries = [
        F.struct(
            F.lit(c).alias("_column"),
            *[F.col(g).alias(g) for g in groups],
            (F.col(c).cast("string") if many else F.col(c)).alias("_drawn"),
        )
        for c in cols
    ]
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    known = F.col("_drawn").isNotNull()
    for g in groups:
        known = known & F.col(g).isNotNull()
    counts = long.filter(known).groupBy("_column", *groups, "_drawn").agg(F.count(F.lit(1)).alias("_n"))
    part = Window.partitionBy("_column", *groups)
    running = part.orderBy("_drawn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    iv = (
        counts.withColumn("_hi", F.sum("_n").over(running))
        .withColumn("_total", F.sum("_n").over(part))
        .withColumn("_lo", F.col("_hi") - F.col("_n"))
    )
    first = F.greatest(F.lit(0), F.floor((F.col("_lo") - 2) * BUCKETS / F.col("_total")).cast("int"))
    last = F.least(F.lit(BUCKETS - 1), F.floor((F.col("_hi") + 1) * BUCKETS / F.col("_total")).cast("int"))
    return iv.select(
        "_column", *groups, "_drawn", "_lo", "_hi", "_total", F.explode(F.sequence(first, last)).alias("_bucket")
    )


def materialize_intervals(intervals: DataFrame) -> tuple[DataFrame, bool]:
    """Write a (small) interval table to the shared folder and report whether it may be broadcast.

    Reading the written table back cuts the lineage, so a lost executor
    re-reads it instead of recomputing the donor aggregation.
    """
    spark = intervals.sparkSession
    path = scratch_dir(spark, "donor_intervals")
    intervals.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, stored.count() <= BROADCAST_INTERVAL_ROWS


def _draw_one(df: DataFrame, col: str, key: str, groups: list[str], iv: DataFrame, seed: int, flag: str | None):
    u = F.pmod(seeded_hash(seed, col, key), F.lit(_TWO53)).cast("double") / float(_TWO53)
    rows = df.withColumns({"_u": u, "_bucket": F.floor(u * BUCKETS).cast("int")}).alias("r")
    i = iv.alias("i")
    pos = F.least(F.floor(F.col("r._u") * F.col("i._total")), F.col("i._total") - 1)
    cond = [F.col(f"r.{g}") == F.col(f"i.{g}") for g in groups] + [
        F.col("r._bucket") == F.col("i._bucket"),
        F.col(f"r.{col}").isNull(),
        (F.col("i._lo") <= pos) & (pos < F.col("i._hi")),
    ]
    joined = rows.join(i, cond, "left")
    drawn = F.col("i._drawn").cast(df.schema[col].dataType)
    cols = [F.coalesce(F.col(f"r.{c}"), drawn).alias(c) if c == col else F.col(f"r.{c}") for c in df.columns]
    if flag:
        cols.append(F.col("i._drawn").isNotNull().alias(flag))
    return joined.select(*cols)


def impute_from_donors(
    df: DataFrame,
    cols: list[str] | str,
    key: str,
    groups: list[str] | None = None,
    seed: int = 42,
    flag: str | None = None,
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls of each of ``cols`` with draws from the known values of the same group.

    ``donors`` (default ``df``) supplies the known values. A row whose group
    has no donors, or whose group key is null, stays null. Known values never
    change, and every input row gives exactly one output row. ``flag`` (only
    with one column) names a boolean column that is true where a value was
    drawn.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    groups = list(groups or [])
    intervals, small = materialize_intervals(donor_intervals(donors if donors is not None else df, cols, groups))
    out = df
    for c in cols:
        iv = intervals.filter(F.col("_column") == c).drop("_column")
        out = _draw_one(out, c, key, groups, F.broadcast(iv) if small else iv, seed, flag if len(cols) == 1 else None)
    return out


def fill_with_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill remaining nulls of each column with its overall mode (smallest value on ties).

    All modes come from one aggregation; the one-row result is broadcast.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("e")
    ).select("e.*").filter(F.col("v").isNotNull())
    counts = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("c").agg(F.min_by(F.col("v"), F.struct((-F.col("n")).alias("n"), F.col("v").alias("v"))).alias("m"))
    row = modes.agg(*[F.max(F.when(F.col("c") == c, F.col("m"))).alias(f"_mode_{c}") for c in cols])
    filled = df.crossJoin(F.broadcast(row))
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_mode_{c}").cast(df.schema[c].dataType)) for c in cols}
    ).drop(*[f"_mode_{c}" for c in cols])
