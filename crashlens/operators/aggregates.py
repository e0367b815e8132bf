"""Counting, ranking and reshaping operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_counts(
    df: DataFrame,
    cols: list[str],
    k: int | None = None,
    exclude: dict[str, list[str]] | None = None,
    count_name: str = "count",
    name: str = "column_name",
) -> DataFrame:
    """Per column of ``cols``: non-null values ranked by count descending, ties by value, ranks up to ``k``.

    All columns are counted in one pass: rows are unpivoted to
    ``(column, value)`` before a partial-aggregated ``groupBy``; the ranking
    window then runs over distinct values only, and ``rank <= k`` lets Spark
    cut each group to k rows before the window's shuffle.
    """
    exclude = exclude or {}
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("value")) for c in cols])).alias("e")
    ).select("e.*").filter(F.col("value").isNotNull())
    for c, bad in exclude.items():
        long = long.filter(~((F.col(name) == c) & F.col("value").isin(bad)))
    counts = long.groupBy(name, "value").agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(name).orderBy(F.col(count_name).desc(), F.col("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select(name, F.col("rank").cast("int").alias("rank"), "value", count_name)


def top_values(df: DataFrame, col: str, k: int, count_name: str = "count") -> DataFrame:
    """The k most frequent non-null values of one column (ties by value), as ``(value, count, rank)``."""
    return ranked_counts(df, [col], k, count_name=count_name).drop("column_name")


def crosstab_long(df: DataFrame, row: str, col: str, count_name: str = "count") -> DataFrame:
    """Zero-filled counts for every observed row value x observed column value (nulls left out).

    The cross product is taken between the distinct values only, after the
    counts are aggregated.
    """
    base = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = base.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    rows = counts.select(row).distinct()
    cols = counts.select(col).distinct()
    grid = rows.crossJoin(cols)
    return grid.join(counts, [row, col], "left").fillna(0, subset=[count_name])


def rollup_counts(df: DataFrame, outer: str, inner: str, count_name: str = "count") -> DataFrame:
    """Counts per observed (outer, inner) pair plus one subtotal per outer value (no grand total)."""
    base = df.filter(F.col(outer).isNotNull() & F.col(inner).isNotNull())
    out = base.rollup(outer, inner).agg(F.count(F.lit(1)).alias(count_name), F.grouping_id().alias("_gid"))
    return out.filter(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, F.lit("pair")).otherwise(F.lit("borough")).alias("level"),
        outer,
        inner,
        count_name,
    )


def share_table(df: DataFrame, col: str, base: str, k: int | None = None, count_name: str = "records") -> DataFrame:
    """Value shares of ``col`` with one of three denominators.

    ``all``: every row; ``non_null``: rows where the value is set; ``top``: the
    rows holding the k most frequent values, keeping only those values.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    if base == "all":
        denom = df.agg(F.count(F.lit(1)).alias("_d"))
        kept = counts.filter(F.col(col).isNotNull())
    elif base == "non_null":
        kept = counts.filter(F.col(col).isNotNull())
        denom = kept.agg(F.sum(count_name).alias("_d"))
    elif base == "top":
        kept = counts.filter(F.col(col).isNotNull()).orderBy(F.col(count_name).desc(), F.col(col)).limit(k)
        denom = kept.agg(F.sum(count_name).alias("_d"))
    else:
        raise ValueError(f"unknown base {base!r}")
    return kept.crossJoin(F.broadcast(denom)).select(
        F.lit(col).alias("column_name"),
        F.lit(base).alias("base"),
        F.col(col).cast("string").alias("value"),
        count_name,
        (F.col(count_name) / F.col("_d")).alias("share"),
    )
