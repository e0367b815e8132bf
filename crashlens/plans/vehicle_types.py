"""One label per vehicle type, whatever its spelling, and how severe the crashes of each type are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import strip
from crashlens.operators import recode
from crashlens.schemas import VEHICLE_TYPES
from crashlens.sources.feeds import current_crashes

# Words that do not tell types apart: a door count ("4 dr", "4dr", "2-door") and "vehicle".
_FILLER = r"(?<![\p{L}\p{Nd}])(\p{Nd}+ ?(dr|door)|vehicle)(?![\p{L}\p{Nd}])"


def _word_set(text: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.split(text, " "), lambda w: w != "")))


def type_words(text: Column) -> Column:
    """The sorted set of words that names a vehicle type; texts with equal sets mean the same type."""
    spaced = F.regexp_replace(F.regexp_replace(F.lower(text), "-", ""), r"[^\p{L}\p{Nd}]+", " ")
    telling = _word_set(F.regexp_replace(spaced, _FILLER, " "))
    return F.when(F.size(telling) > 0, telling).otherwise(_word_set(spaced))


def vehicle_labels(crashes: DataFrame) -> DataFrame:
    """``(vehicle_type, label, uses)`` of every distinct text in the five vehicle slots.

    The label is the most used stripped text of the type, ties by text; null for a text without words.
    All work after the first count is on distinct texts.
    """
    texts = crashes.select(F.explode(F.array_compact(F.array(*VEHICLE_TYPES))).alias("vehicle_type"))
    uses = texts.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("uses")).withColumn("_words", type_words(F.col("vehicle_type")))
    pooled = uses.filter(F.size("_words") > 0).groupBy("_words", strip("vehicle_type").alias("_text")).agg(F.sum("uses").alias("_n"))
    labels = pooled.groupBy("_words").agg(F.min_by("_text", F.struct(-F.col("_n"), F.col("_text"))).alias("label"))
    return uses.join(labels, "_words", "left").select("vehicle_type", "label", "uses")


def vehicle_type_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical label and the number of uses of every vehicle type text of current crashes."""
    return vehicle_labels(current_crashes(spark, data_dir))


def vehicle_type_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle label: crashes with it in any slot, their share, and how many hurt or killed someone.

    Crashes are first counted by their set of vehicle texts and outcome, so the labels meet
    combinations, not crashes.
    """
    crashes = current_crashes(spark, data_dir)
    types = F.array_sort(F.array_distinct(F.array_compact(F.array(*VEHICLE_TYPES))))
    hurt, fatal = (F.coalesce(F.col(f"number_of_persons_{o}") > 0, F.lit(False)) for o in ("injured", "killed"))
    combination = ["_types", "_hurt", "_fatal", "_n"]
    combined = (
        recode.fill_casualty_totals(crashes)
        .groupBy(types.alias("_types"), hurt.alias("_hurt"), fatal.alias("_fatal"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    labels = vehicle_labels(crashes).filter(F.col("label").isNotNull()).select("vehicle_type", "label")
    involved = combined.withColumn("vehicle_type", F.explode("_types")).join(labels, "vehicle_type").groupBy(*combination).agg(
        F.collect_set("label").alias("_labels")
    )
    everything = involved.agg(F.sum("_n").alias("_all"))
    counts = involved.withColumn("label", F.explode("_labels")).groupBy("label").agg(
        F.sum("_n").alias("crashes"),
        F.sum(F.when(F.col("_hurt"), F.col("_n")).otherwise(0)).alias("injury_crashes"),
        F.sum(F.when(F.col("_fatal"), F.col("_n")).otherwise(0)).alias("fatal_crashes"),
    )
    return counts.crossJoin(F.broadcast(everything)).select(
        "label",
        "crashes",
        (F.col("crashes") / F.col("_all")).alias("share"),
        "injury_crashes",
        "fatal_crashes",
        (F.col("fatal_crashes") * 1000.0 / F.col("crashes")).alias("fatal_per_1000"),
    )
