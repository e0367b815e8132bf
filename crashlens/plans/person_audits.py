"""Distributions and audits of the person feed: ages, labels and crosstabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import strip
from crashlens.operators import stats
from crashlens.operators.aggregates import crosstab_long, ranked_counts
from crashlens.operators.profile import round_half_up
from crashlens.operators.recode import valid_age
from crashlens.plans.person_cleaning import clean_person_table
from crashlens.sources.feeds import current_persons


def _ages(df: DataFrame) -> DataFrame:
    """Non-null, non-NaN raw ages."""
    return df.filter(F.col("person_age").isNotNull() & ~F.isnan("person_age"))


def _valid_ages(df: DataFrame) -> DataFrame:
    return df.withColumn("person_age", valid_age("person_age")).filter(F.col("person_age").isNotNull())


def age_range_outliers(spark: SparkSession, data_dir: str, low: float = 1.0, high: float = 91.0) -> DataFrame:
    """Ages under ``low`` and over ``high``: counts, share of all persons, 10 smallest distinct values."""
    df = current_persons(spark, data_dir)
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    age = F.col("person_age")
    side = F.when(age < low, F.lit("low")).when(age > high, F.lit("high"))
    counts = _ages(df).select(side.alias("side"), age).filter(F.col("side").isNotNull()).groupBy("side", "person_age").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("side").orderBy("person_age")
    smallest = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 10)
    per_side = counts.groupBy("side").agg(F.sum("n").alias("offenders"))
    values = smallest.groupBy("side").agg(F.array_sort(F.collect_list("person_age")).alias("smallest_values"))
    sides = spark.createDataFrame([("low",), ("high",)], "side string")
    out = sides.join(per_side, "side", "left").join(values, "side", "left").crossJoin(F.broadcast(total))
    return out.select(
        "side",
        F.coalesce(F.col("offenders"), F.lit(0)).cast("long").alias("offenders"),
        round_half_up(F.try_divide(F.coalesce(F.col("offenders"), F.lit(0)) * 100.0, F.col("_all"))).alias("pct"),
        F.coalesce(F.col("smallest_values"), F.array().cast("array<double>")).alias("smallest_values"),
    )


def age_iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5, shown: int = 5) -> DataFrame:
    """One row: quartile fences of raw ages (null without ages), persons strictly outside them and the smallest offending values."""
    df = current_persons(spark, data_dir)
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    counts = stats.value_counts(_ages(df).select(F.col("person_age").alias("value")), [])
    fences = stats.iqr_fences(counts, [], k=k)
    side = F.when(F.col("value") < F.col("lower"), "low").when(F.col("value") > F.col("upper"), "high")
    outside = counts.crossJoin(F.broadcast(fences.select("lower", "upper"))).select(side.alias("side"), "value").filter("side is not null")
    place = F.row_number().over(Window.partitionBy("side").orderBy("value"))
    first = outside.withColumn("_place", place).filter(F.col("_place") <= shown)
    values = first.agg(*[F.array_sort(F.collect_list(F.when(F.col("side") == s, F.col("value")))).alias(f"{s}_values") for s in ("low", "high")])
    fenced = total.join(F.broadcast(fences), F.lit(True), "left").fillna(0, subset=["outliers"])
    return fenced.crossJoin(F.broadcast(values)).select(
        "q1",
        "q3",
        "iqr",
        "lower",
        "upper",
        F.col("outliers").cast("long").alias("outliers"),
        round_half_up(F.try_divide(F.col("outliers") * 100.0, F.col("_all"))).alias("pct"),
        "low_values",
        "high_values",
    )


def smallest_age_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Frequencies of the k smallest distinct raw ages."""
    counts = _ages(current_persons(spark, data_dir)).groupBy("person_age").agg(F.count(F.lit(1)).alias("persons"))
    return counts.orderBy("person_age").limit(k)


def approx_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentile of valid age per (person_type, person_sex)."""
    pcts = [5, 25, 50, 75, 95]
    df = _valid_ages(current_persons(spark, data_dir))
    agg = df.groupBy("person_type", "person_sex").agg(
        F.percentile_approx("person_age", [p / 100 for p in pcts], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("persons"),
    )
    entries = [F.struct(F.lit(p).alias("percentile"), F.col("_q")[i].alias("age_at_p")) for i, p in enumerate(pcts)]
    return agg.select("person_type", "person_sex", "persons", F.explode(F.array(*entries)).alias("e")).select(
        "person_type", "person_sex", "e.percentile", "e.age_at_p", "persons"
    )


def age_histogram_by_sex(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of valid ages over [1, 91], overall and for sex M, F and U."""
    df = _valid_ages(current_persons(spark, data_dir)).select("person_age", "person_sex")
    groups = F.array(F.lit("all"), F.when(F.col("person_sex").isin("M", "F", "U"), F.col("person_sex")))
    long = df.select("person_age", F.explode(F.array_compact(groups)).alias("group"))
    counted = (
        long.withColumn("bin", stats.equal_width_bin(F.col("person_age"), 1.0, 91.0, bins))
        .groupBy("group", "bin")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    grid = spark.createDataFrame([(g,) for g in ("all", "M", "F", "U")], "group string").crossJoin(
        spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    )
    width = 90.0 / bins
    out = grid.join(counted, ["group", "bin"], "left").fillna(0, subset=["persons"])
    return out.select(
        "group",
        "bin",
        (F.lit(1.0) + F.col("bin") * F.lit(width)).alias("bin_start"),
        (F.lit(1.0) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
        "persons",
    )


def age_density_by_type(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of valid age per person type on 100 points from min to max."""
    df = _valid_ages(current_persons(spark, data_dir))
    counts = stats.value_counts(df.select("person_type", F.col("person_age").alias("value")), ["person_type"])
    return stats.gaussian_kde(counts, ["person_type"], points)


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of valid recorded age by person type and by injury outcome."""
    df = _valid_ages(current_persons(spark, data_dir))
    groups = F.array(*[F.struct(F.lit(c).alias("grouping"), F.col(c).alias("group_value")) for c in ("person_type", "person_injury")])
    long = df.select(F.inline(groups), F.col("person_age").cast("double").alias("value")).filter(F.col("group_value").isNotNull())
    keys = ["grouping", "group_value"]
    box = stats.box_stats_from_counts(stats.value_counts(long, keys), keys)
    return box.select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def age_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured and killed persons, and their shares, by ten-year band of recorded age and person type.

    Persons without a valid age form the band 'unknown'.
    """
    df = current_persons(spark, data_dir).withColumn("_low", (F.floor(valid_age("person_age") / 10) * 10).cast("int"))
    band = F.coalesce(F.concat(F.col("_low").cast("string"), F.lit("-"), (F.col("_low") + 9).cast("string")), F.lit("unknown"))
    counts = df.groupBy(band.alias("age_band"), F.lower(strip("person_type")).alias("person_type")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("person_injury") == "Injured").alias("injured"),
        F.count_if(F.col("person_injury") == "Killed").alias("killed"),
    )
    return counts.select("*", *[(F.col(c) / F.col("persons")).alias(f"{c}_share") for c in ("injured", "killed")])


def person_label_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts: position by sex, emotional status by injury, pedestrian action by injury."""
    df = current_persons(spark, data_dir)
    parts = []
    for name, row, col in [
        ("position_by_sex", "position_in_vehicle", "person_sex"),
        ("emotional_by_injury", "emotional_status", "person_injury"),
        ("action_by_injury", "ped_action", "person_injury"),
    ]:
        t = crosstab_long(df.select(row, col), row, col, "persons")
        parts.append(t.select(F.lit(name).alias("crosstab"), F.col(row).alias("row_value"), F.col(col).alias("col_value"), "persons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outcome_given_equipment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of injury outcome within each safety group, and within each ejection value."""
    df = clean_person_table(spark, data_dir)
    long = df.select(
        "person_injury",
        F.explode(
            F.array(
                F.struct(F.lit("safety").alias("given"), F.col("safety_equipment").alias("row_value")),
                F.struct(F.lit("ejection").alias("given"), F.col("ejection").alias("row_value")),
            )
        ).alias("e"),
    ).select("e.given", "e.row_value", "person_injury")
    counts = long.filter(F.col("row_value").isNotNull() & F.col("person_injury").isNotNull()).groupBy(
        "given", "row_value", "person_injury"
    ).agg(F.count(F.lit(1)).alias("persons"))
    w = Window.partitionBy("given", "row_value")
    return counts.withColumn("share", F.col("persons") / F.sum("persons").over(w))


_OUTCOMES = ["Injured", "Killed", "Unspecified"]


def person_type_injury_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person type by injury counts within each of the 7 non-empty subsets of the three outcomes."""
    df = current_persons(spark, data_dir)
    counts = (
        df.filter(F.col("person_type").isNotNull() & F.col("person_injury").isin(_OUTCOMES))
        .groupBy("person_type", "person_injury")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    members = []
    for mask in range(1, 8):
        chosen = [o for i, o in enumerate(_OUTCOMES) if mask & (1 << i)]
        for o in chosen:
            members.append(("+".join(chosen), o))
    subsets = spark.createDataFrame(members, "subset string, person_injury string")
    return counts.join(F.broadcast(subsets), "person_injury").select("subset", "person_type", "person_injury", "persons")


def person_label_joint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of (person type, injury, value) for each imputed label, nulls kept."""
    cols = ["ejection", "emotional_status", "bodily_injury", "position_in_vehicle", "complaint", "safety_equipment", "ped_role"]
    df = current_persons(spark, data_dir)
    long = df.select(
        "person_type",
        "person_injury",
        F.explode(F.array(*[F.struct(F.lit(c).alias("label_column"), F.col(c).alias("value")) for c in cols])).alias("e"),
    ).select("e.label_column", "person_type", "person_injury", "e.value")
    return long.groupBy("label_column", "person_type", "person_injury", "value").agg(
        F.count(F.lit(1)).alias("persons")
    ).select("label_column", "person_type", "person_injury", "value", F.col("value").isNull().alias("is_null"), "persons")


def top_person_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent values of clean person columns, placeholder labels excluded, per preset."""
    df = clean_person_table(spark, data_dir)
    placeholders = ["Does Not Apply", "Unknown"]
    excluded = {
        "contributing_factor_1": ["Unspecified"],
        "contributing_factor_2": ["Unspecified"],
        "bodily_injury": placeholders,
        "complaint": [*placeholders, "None Visible"],
    }
    most = {
        "ped_action": 10,
        "safety_equipment": 8,
        "contributing_factor_1": 10,
        "contributing_factor_2": 10,
        "bodily_injury": 10,
        "complaint": 15,
        "ped_location": 5,
    }
    # locations are those of pedestrians; all columns are counted in one pass
    df = df.withColumn("ped_location", F.when(F.col("person_type") == "Pedestrian", F.col("ped_location")))
    ranked = ranked_counts(df, list(most), max(most.values()), excluded, "persons")
    limit = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(k)) for c, k in most.items()])
    return ranked.filter(F.col("rank") <= limit)


def persons_per_crash(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Distribution of person rows per crash id: the k smallest sizes with mean, median and max."""
    df = current_persons(spark, data_dir).filter(F.col("collision_id").isNotNull())
    sizes = df.groupBy("collision_id").agg(F.count(F.lit(1)).alias("size"))
    freq = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("crashes"))
    overall = freq.agg(
        F.sum("crashes").alias("_ids"),
        (F.sum(F.col("size") * F.col("crashes")) / F.sum("crashes")).alias("mean_size"),
        F.percentile(F.col("size"), F.lit(0.5), F.col("crashes")).alias("median_size"),
        F.max("size").alias("max_size"),
    )
    smallest = freq.orderBy("size").limit(k)
    return smallest.crossJoin(F.broadcast(overall)).select(
        "size",
        "crashes",
        (F.col("crashes") * 100.0 / F.col("_ids")).alias("pct"),
        "mean_size",
        "median_size",
        "max_size",
    )
