"""Joins that stay balanced when one key holds a large share of the rows.

A feed can tie a third of its rows to one key (a bulk-linked crash, a fallback
coordinate). A plain shuffle join sends all of those rows to one task. The
join below looks for such keys in a sample of the key columns. Without any,
it is a plain join. Otherwise the rows of a hot key are dealt over as many
salts as its size asks for, and its one partner row is copied once per salt.
The sample decides the layout only: every salt of a key meets the partner row,
so the result is that of the plain join whatever the sample holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Rows of one key that a task takes without being split.
PART_ROWS = 100_000
# Larger tables take larger parts: all keys together are cut into fewer than
# twice this many, which bounds the hot keys and the copies of partner rows.
MOST_PARTS = 100_000
SAMPLED_SHARE = 0.01


def hot_keys(
    df: DataFrame, keys: list[str], part_rows: int = PART_ROWS, sampled_share: float = SAMPLED_SHARE
) -> list[tuple]:
    """Keys of about ``part_rows`` rows or more, each followed by the number of salts it needs.

    Null keys never join, so they are left out. At most ``MOST_PARTS`` keys are returned.
    """
    sample = df.select(*keys).dropna().sample(sampled_share, seed=1)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.filter(F.col("_rows") >= part_rows * sampled_share)
    large = counts.agg(F.sum("_rows").alias("_all"))
    part = F.greatest(F.lit(part_rows * sampled_share), F.col("_all") / MOST_PARTS)
    salts = F.ceil(F.col("_rows") / part).cast("int")
    found = counts.crossJoin(F.broadcast(large)).select(*keys, salts.alias("_salts")).filter("_salts > 1")
    return [tuple(r) for r in found.collect()]


def join_many_to_one(
    many: DataFrame,
    one: DataFrame,
    keys: list[str] | str,
    how: str = "inner",
    part_rows: int = PART_ROWS,
    sampled_share: float = SAMPLED_SHARE,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``many`` (keys may repeat, possibly heavily) to ``one`` (keys unique).

    ``tasks`` fixes the number of partitions, for rows that grow much in memory.

    Supported ``how``: inner, left, left_semi, left_anti. The table of hot keys
    has at most ``MOST_PARTS`` rows and is broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    found = hot_keys(many, keys, part_rows, sampled_share)
    if not found:
        return (many.repartition(tasks, *keys) if tasks else many).join(one, keys, how)
    schema = StructType([*(StructField(k, many.schema[k].dataType) for k in keys), StructField("_salts", IntegerType())])
    hot = F.broadcast(many.sparkSession.createDataFrame(found, schema))
    salts = F.coalesce("_salts", F.lit(1))
    own = F.pmod(F.xxhash64(*[F.col(c) for c in many.columns]), salts).cast("int")
    salted_many = many.join(hot, keys, "left").withColumn("_salt", own).drop("_salts")
    salted_one = one.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    if tasks:
        salted_many = salted_many.repartition(tasks, *keys, "_salt")
    return salted_many.join(salted_one, [*keys, "_salt"], how).drop("_salt")
