"""Where and when crashes are worst: by hour, year, month, junction, resident and factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import strip
from crashlens.functions.timeparse import parse_crash_datetime
from crashlens.operators import recode
from crashlens.plans.crash_cleaning import clean_crash_table
from crashlens.schemas import CRASH_FACTORS
from crashlens.sources.feeds import current_crashes, read_area_population


def _total(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def _severity() -> list[Column]:
    """Crashes, persons injured and persons killed of a group of crashes."""
    return [
        F.count(F.lit(1)).alias("crashes"),
        _total("number_of_persons_injured").alias("injured"),
        _total("number_of_persons_killed").alias("killed"),
    ]


def _timed(crashes: DataFrame) -> DataFrame:
    timed = crashes.withColumn("crash_datetime", parse_crash_datetime("crash_date", "crash_time"))
    return timed.filter(F.col("crash_datetime").isNotNull())


def severity_by_hour_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, injured and killed per borough and hour of day, and each hour's share of the borough's casualties.

    Every borough has all 24 hours. The share is null in a borough without casualties.
    """
    crashes = clean_crash_table(spark, data_dir).filter(F.col("crash_datetime").isNotNull())
    counts = crashes.groupBy("borough", F.hour("crash_datetime").alias("hour")).agg(*_severity())
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    filled = counts.select("borough").distinct().select("borough", hours).join(counts, ["borough", "hour"], "left").fillna(0)
    casualties = F.col("injured") + F.col("killed")
    share = F.try_divide(casualties.cast("double"), F.sum(casualties).over(Window.partitionBy("borough")))
    return filled.select("borough", "hour", "crashes", "injured", "killed", share.alias("casualty_share"))


def crash_rate_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and deaths per 100,000 residents of each borough and zip code in each year, ranked within the year.

    Areas of either input appear. Those without residents have no rate and no rank.
    """

    def by_area(df: DataFrame) -> DataFrame:
        areas = F.array(*[F.struct(F.lit(level).alias("level"), F.upper(strip(c)).alias("area")) for level, c in (("borough", "borough"), ("zip", "zip_code"))])
        long = df.withColumn("_a", F.explode(areas)).select("_a.*", "*").drop("_a")
        return long.filter((F.col("area") != "") & F.col("year").isNotNull()).groupBy("level", "area", "year")

    crashes = clean_crash_table(spark, data_dir).filter(F.col("crash_datetime").isNotNull())
    yearly = crashes.groupBy("borough", "zip_code", F.year("crash_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("crashes"), _total("number_of_persons_killed").alias("killed")
    )
    counted = by_area(yearly).agg(F.sum("crashes").alias("crashes"), F.sum("killed").alias("killed"))
    residents = by_area(read_area_population(spark, data_dir)).agg(
        _total("population").alias("population"), F.count_if(F.col("population").isNull()).alias("missing")
    )
    areas = counted.join(residents, ["level", "area", "year"], "full").fillna(0, subset=["crashes", "killed", "missing"])
    populated = F.when(F.col("population") > 0, F.col("population"))
    rates = areas.withColumns(
        {"crashes_per_100k": F.col("crashes") * 100000.0 / populated, "killed_per_100k": F.col("killed") * 100000.0 / populated}
    )
    order = Window.partitionBy("level", "year").orderBy(F.col("crashes_per_100k").desc_nulls_last())
    rank = F.when(F.col("crashes_per_100k").isNotNull(), F.rank().over(order))
    return rates.select(
        "level", "area", "year", "crashes", "killed", "population", "missing", "crashes_per_100k", "killed_per_100k", rank.alias("rank")
    )


def persistent_crash_junctions(spark: SparkSession, data_dir: str, worst: int = 15) -> DataFrame:
    """Junctions among the ``worst`` of at least one year: in how many years, their best rank and all their crashes.

    A junction is a pair of street names in either order, compared without case and extra blanks.
    """
    crashes = _timed(current_crashes(spark, data_dir))
    on, cross = (F.upper(F.regexp_replace(strip(c), r"\s+", " ")) for c in ("on_street_name", "cross_street_name"))
    named = crashes.withColumns({"_on": on, "_cross": cross}).filter("_on <> '' and _cross <> ''")
    junction = ["street_a", "street_b"]
    yearly = named.groupBy(
        F.least("_on", "_cross").alias("street_a"), F.greatest("_on", "_cross").alias("street_b"), F.year("crash_datetime").alias("year")
    ).agg(*_severity())
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("crashes").desc()))
    top = yearly.select(*junction, rank.alias("_rank")).filter(F.col("_rank") <= worst).groupBy(*junction).agg(
        F.count(F.lit(1)).cast("int").alias("years_in_top"), F.min("_rank").alias("best_rank")
    )
    totals = yearly.groupBy(*junction).agg(*[F.sum(c).alias(c) for c in ("crashes", "injured", "killed")])
    return top.join(totals, junction)


def factor_fatality_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio, with a 95 % interval, of a crash being fatal rather than injury-only given each factor.

    A crash counts once for each factor that any of its vehicles has.
    """
    crashes = recode.fill_casualty_totals(recode.standardize_factors(current_crashes(spark, data_dir)))
    fatal = F.coalesce(F.col("number_of_persons_killed") > 0, F.lit(False))
    harmful = crashes.withColumn("_fatal", fatal).filter("_fatal or number_of_persons_injured > 0")
    sides = [F.count_if("_fatal").alias("fatal_with"), F.count_if(~F.col("_fatal")).alias("injury_with")]
    slots = F.array(*[F.when((strip(c) != "") & (F.col(c) != "Unspecified"), F.col(c)) for c in CRASH_FACTORS])
    factors = F.explode(F.array_distinct(F.array_compact(slots))).alias("factor")
    counts = harmful.select("_fatal", factors).groupBy("factor").agg(*sides)
    totals = harmful.agg(*sides).toDF("_fatal_all", "_injury_all")
    table = counts.crossJoin(F.broadcast(totals)).withColumns(
        {"fatal_without": F.col("_fatal_all") - F.col("fatal_with"), "injury_without": F.col("_injury_all") - F.col("injury_with")}
    )
    a, b, c, d = (F.col(x).cast("double") for x in ("fatal_with", "injury_with", "fatal_without", "injury_without"))
    spread = F.exp(1.96 * F.sqrt(sum(F.try_divide(F.lit(1.0), x) for x in (a, b, c, d))))
    rated = table.withColumns({"odds_ratio": F.try_divide(a * d, b * c), "_spread": spread})
    return rated.select(
        "factor", "fatal_with", "injury_with", "fatal_without", "injury_without", "odds_ratio",
        (F.col("odds_ratio") / F.col("_spread")).alias("ci_low"), (F.col("odds_ratio") * F.col("_spread")).alias("ci_high"),
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, injured and killed per month, city-wide and per borough, with the change against a year before.

    Months without crashes count 0. Crashes that cleaning removes belong to borough 'Unknown'.
    """
    crashes = recode.fill_casualty_totals(_timed(current_crashes(spark, data_dir))).drop("borough").alias("c")
    boroughs = clean_crash_table(spark, data_dir).select("collision_id", "borough").alias("b")
    located = crashes.join(boroughs, F.col("c.collision_id").eqNullSafe(F.col("b.collision_id")), "left")
    monthly = located.groupBy(
        F.coalesce("borough", F.lit("Unknown")).alias("borough"), F.trunc("crash_datetime", "month").alias("month_start")
    ).agg(*_severity())
    measures = ["crashes", "injured", "killed"]
    area = F.explode(
        F.array(
            F.struct(F.lit("city").alias("level"), F.lit("ALL").alias("area")),
            F.struct(F.lit("borough").alias("level"), F.col("borough").alias("area")),
        )
    )
    counts = monthly.withColumn("_a", area).groupBy("_a.level", "_a.area", "month_start").agg(*[F.sum(m).alias(m) for m in measures])
    span = counts.agg(F.min("month_start").alias("_first"), F.max("month_start").alias("_last"))
    months = span.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    keys = ["level", "area", "month_start"]
    filled = counts.select("level", "area").distinct().crossJoin(F.broadcast(months)).join(counts, keys, "left").fillna(0, subset=measures)
    year_before = Window.partitionBy("level", "area").orderBy("month_start")

    def change(measure: str) -> Column:
        before = F.lag(measure, 12).over(year_before)
        return F.try_divide((F.col(measure) - before) * 100.0, before).alias(f"{measure}_change_pct")

    return filled.select(*keys, *measures, *[change(m) for m in measures])
