"""Descriptive statistics and time series of current crashes and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_crash_datetime
from crashlens.operators import stats
from crashlens.operators.aggregates import crosstab_long, ranked_counts, rollup_counts
from crashlens.schemas import COUNTERS
from crashlens.sources.feeds import current_crashes, current_persons

_SUM_NAMES = {
    "number_of_persons_injured": "persons_injured",
    "number_of_persons_killed": "persons_killed",
    "number_of_pedestrians_injured": "pedestrians_injured",
    "number_of_pedestrians_killed": "pedestrians_killed",
    "number_of_cyclist_injured": "cyclists_injured",
    "number_of_cyclist_killed": "cyclists_killed",
    "number_of_motorist_injured": "motorists_injured",
    "number_of_motorist_killed": "motorists_killed",
}


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _timed_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = current_crashes(spark, data_dir)
    return df.withColumn("crash_datetime", parse_crash_datetime("crash_date", "crash_time")).filter(
        F.col("crash_datetime").isNotNull()
    )


def _timed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    df = current_persons(spark, data_dir)
    return df.withColumn("crash_datetime", parse_crash_datetime("crash_date", "crash_time")).filter(
        F.col("crash_datetime").isNotNull()
    )


def borough_casualty_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and the eight casualty sums per borough (null counters count 0)."""
    df = current_crashes(spark, data_dir).filter(F.col("borough").isNotNull())
    return df.groupBy("borough").agg(
        F.count(F.lit(1)).alias("crashes"), *[_zero_sum(c).alias(n) for c, n in _SUM_NAMES.items()]
    )


def crash_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons injured and killed over all crashes, per road user and as reported in total."""
    users = {"Pedestrian": "pedestrians", "Cyclist": "cyclist", "Motorist": "motorist", "All": "persons"}
    sums = current_crashes(spark, data_dir).agg(*[_zero_sum(c).alias(c) for c in COUNTERS])
    rows = [
        F.struct(F.lit(user).alias("road_user"), *[F.col(f"number_of_{c}_{o}").alias(o) for o in ("injured", "killed")])
        for user, c in users.items()
    ]
    return sums.select(F.inline(F.array(*rows)))


def _top_factor_values(df: DataFrame, k: int) -> DataFrame:
    return ranked_counts(df, ["contributing_factor_vehicle_1"], k).select(
        F.col("value").alias("factor"), "rank"
    )


def borough_factor_crosstab(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Zero-filled crash counts by borough and the k most frequent first factors."""
    df = current_crashes(spark, data_dir)
    top = _top_factor_values(df, k).select("factor")
    kept = df.select("borough", F.col("contributing_factor_vehicle_1").alias("factor")).join(
        F.broadcast(top), "factor", "left_semi"
    )
    boroughs = df.filter(F.col("borough").isNotNull()).select("borough").distinct()
    counts = kept.filter(F.col("borough").isNotNull()).groupBy("borough", "factor").agg(F.count(F.lit(1)).alias("crashes"))
    grid = boroughs.crossJoin(F.broadcast(top))
    return grid.join(counts, ["borough", "factor"], "left").fillna(0, subset=["crashes"]).select("borough", "factor", "crashes")


def borough_vehicle_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash counts per observed (borough, first vehicle type) pair, plus one subtotal per borough."""
    df = current_crashes(spark, data_dir).select("borough", F.col("vehicle_type_code_1").alias("vehicle_type"))
    return rollup_counts(df, "borough", "vehicle_type", "crashes")


def counter_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the eight counters on pairwise complete crashes."""
    return stats.correlation_matrix(current_crashes(spark, data_dir), COUNTERS)


def counter_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter: n, mean, median, std, skewness, quartiles and quartile-fence outliers; a counter without values has n = 0."""
    long = stats.long_values(current_crashes(spark, data_dir), COUNTERS, "counter")
    counts = stats.value_counts(long, ["counter"])
    m = stats.moments_from_counts(counts, ["counter"])
    f = stats.iqr_fences(counts, ["counter"])
    med = stats.quantiles_from_counts(counts, ["counter"], [0.5]).withColumnRenamed("q0", "median")
    every = spark.createDataFrame([(c,) for c in COUNTERS], "counter string")
    out = every.join(m.join(med, "counter").join(f, "counter"), "counter", "left").fillna(0, subset=["n", "outliers"])
    return out.select(
        "counter",
        F.col("n").cast("long").alias("n"),
        "mean",
        "median",
        "std",
        "skewness",
        "q1",
        "q3",
        F.col("outliers").cast("long").alias("outliers"),
        F.try_divide(F.col("outliers") * 100.0, F.col("n")).alias("outlier_pct"),
    )


def _box(counts: DataFrame, group: str) -> DataFrame:
    b = stats.box_stats_from_counts(counts, [group])
    return b.select(
        group,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("long").alias("outliers"),
    )


def injury_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of persons injured per crash by borough."""
    df = current_crashes(spark, data_dir).filter(
        F.col("borough").isNotNull() & F.col("number_of_persons_injured").isNotNull()
    )
    counts = stats.value_counts(df.select("borough", F.col("number_of_persons_injured").cast("double").alias("value")), ["borough"])
    return _box(counts, "borough")


def injuries_by_top_factors(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Box statistics of persons injured per crash for the k most frequent first factors."""
    df = current_crashes(spark, data_dir)
    top = _top_factor_values(df, k)
    kept = df.filter(F.col("number_of_persons_injured").isNotNull()).select(
        F.col("contributing_factor_vehicle_1").alias("factor"), F.col("number_of_persons_injured").cast("double").alias("value")
    )
    counts = stats.value_counts(kept.join(F.broadcast(top.select("factor")), "factor", "left_semi"), ["factor"])
    return _box(counts, "factor").join(F.broadcast(top), "factor").select(
        "factor", "rank", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def injury_density_by_weekday(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of persons injured per crash for each weekday, Monday first."""
    df = _timed_crashes(spark, data_dir).filter(F.col("number_of_persons_injured").isNotNull())
    order = F.weekday("crash_datetime") + 1
    values = df.select(order.alias("weekday_order"), F.col("number_of_persons_injured").cast("double").alias("value"))
    density = stats.gaussian_kde(stats.value_counts(values, ["weekday_order"]), ["weekday_order"], points)
    name = F.element_at(F.array(*[F.lit(d) for d in _WEEKDAYS]), F.col("weekday_order"))
    return density.select(name.alias("weekday"), "weekday_order", "point", "x", "bandwidth", "density")


def severity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crashes, crashes with anyone injured, crashes with anyone killed, with shares."""
    df = current_crashes(spark, data_dir)
    row = df.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("number_of_persons_injured") > 0).alias("injured"),
        F.count_if(F.col("number_of_persons_killed") > 0).alias("killed"),
    )
    entries = [F.struct(F.lit(s).alias("stage"), F.col(s).alias("crashes")) for s in ("all", "injured", "killed")]
    out = row.select(F.col("all").alias("_all"), F.explode(F.array(*entries)).alias("e")).select("_all", "e.*")
    return out.select("stage", "crashes", F.try_divide(F.col("crashes") * 100.0, F.col("_all")).alias("pct"))


def top_crash_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent raw values of first factor (30), first vehicle (8), on street (15) and zip (20)."""
    df = current_crashes(spark, data_dir)
    presets = [("contributing_factor_vehicle_1", 30), ("vehicle_type_code_1", 8), ("on_street_name", 15), ("zip_code", 20)]
    parts = [ranked_counts(df, [c], k, count_name="crashes") for c, k in presets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per observed calendar date (gaps not filled)."""
    df = _timed_crashes(spark, data_dir)
    return df.groupBy(F.to_date("crash_datetime").alias("crash_date")).agg(F.count(F.lit(1)).alias("crashes"))


def _monthly(df: DataFrame, entity: str) -> DataFrame:
    counts = df.groupBy(F.last_day("crash_datetime").alias("month_end")).agg(F.count(F.lit(1)).alias("records"))
    span = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = span.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return months.join(counts, "month_end", "left").fillna(0, subset=["records"]).select(
        F.lit(entity).alias("entity"), "month_end", "records"
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and persons per month (labelled by month end), every month in each span, empty months 0."""
    return _monthly(_timed_crashes(spark, data_dir), "crash").unionByName(_monthly(_timed_persons(spark, data_dir), "person"))


def monthly_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per observed month (month start) and observed borough, zero-filled."""
    df = _timed_crashes(spark, data_dir).filter(F.col("borough").isNotNull())
    df = df.select(F.trunc("crash_datetime", "month").alias("month_start"), "borough")
    return crosstab_long(df, "month_start", "borough", "crashes")


def yearly_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per calendar year of the crash timestamp."""
    df = _timed_crashes(spark, data_dir)
    return df.groupBy(F.year("crash_datetime").alias("year")).agg(F.count(F.lit(1)).alias("crashes"))


def hourly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and injured and killed sums per hour of the full crash timestamp."""
    df = _timed_crashes(spark, data_dir)
    return df.groupBy(F.hour("crash_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("crashes"),
        _zero_sum("number_of_persons_injured").alias("injured"),
        _zero_sum("number_of_persons_killed").alias("killed"),
    )


_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by weekday and hour: crashes with empty cells 0, persons with empty cells null."""
    grid = spark.createDataFrame(
        [(e, d, i + 1, h) for e in ("crash", "person") for i, d in enumerate(_WEEKDAYS) for h in range(24)],
        "entity string, weekday string, weekday_order int, hour int",
    )
    parts = []
    for entity, df in (("crash", _timed_crashes(spark, data_dir)), ("person", _timed_persons(spark, data_dir))):
        parts.append(
            df.groupBy(
                (F.weekday("crash_datetime") + 1).alias("weekday_order"), F.hour("crash_datetime").alias("hour")
            )
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("entity", F.lit(entity))
        )
    counts = parts[0].unionByName(parts[1])
    out = grid.join(counts, ["entity", "weekday_order", "hour"], "left")
    filled = F.when(F.col("entity") == "crash", F.coalesce(F.col("records"), F.lit(0))).otherwise(F.col("records"))
    return out.select("entity", "weekday", "weekday_order", "hour", filled.alias("records"))
