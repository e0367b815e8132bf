"""Data-quality audits of the crash feed: coordinates, locations, fields and factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators import geo, recode
from crashlens.operators.profile import completeness, presence_patterns, round_half_up
from crashlens.plans.crash_cleaning import geo_valid
from crashlens.schemas import CRASH_FACTORS, LOCATION_FIELDS, STREETS, VEHICLE_TYPES
from crashlens.sources.feeds import current_crashes

BOX = geo.CITY_BOX


def retention_audit(current: DataFrame) -> DataFrame:
    """Rows charged to the first cleaning rule they fail, rows left after each rule, share retained."""
    rules = [
        ("no_location", ~geo.any_present(current, LOCATION_FIELDS)),
        ("no_coordinates", ~geo.any_present(current, ["latitude", "longitude", "location"])),
        ("zero_point", geo.zero_point()),
        ("outside_box", ~geo.in_box()),
    ]
    first_fail = F.lit(None).cast("int")
    for i, (_, cond) in reversed(list(enumerate(rules, start=1))):
        first_fail = F.when(cond, F.lit(i)).otherwise(first_fail)
    counts = current.groupBy(first_fail.alias("rule_order")).agg(F.count(F.lit(1)).alias("removed"))
    spark = current.sparkSession
    names = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(rules, start=1)], "rule_order int, rule string")
    total = current.agg(F.count(F.lit(1)).alias("_all"))
    removed = names.join(counts, "rule_order", "left").fillna(0, subset=["removed"]).crossJoin(F.broadcast(total))
    running = Window.orderBy("rule_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = removed.withColumn("remaining", F.col("_all") - F.sum("removed").over(running))
    return out.select(
        "rule_order",
        "rule",
        "removed",
        "remaining",
        round_half_up(F.try_divide(F.col("remaining") * 100.0, F.col("_all"))).alias("retained_pct"),
    ).orderBy("rule_order")


def crash_retention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each successive crash cleaning rule, rows left and share retained."""
    return retention_audit(current_crashes(spark, data_dir))


def parse_location_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '(lat, lon)' text of every current crash parsed into two numbers."""
    df = current_crashes(spark, data_dir)
    return geo.with_text_point(df).select("collision_id", "text_latitude", "text_longitude")


def coordinate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of how the location text agrees with the stored coordinates."""
    df = geo.with_text_point(current_crashes(spark, data_dir))
    lat_ok, lon_ok = geo.finite("latitude"), geo.finite("longitude")
    loc_ok = F.col("location").isNotNull()
    all_three = lat_ok & lon_ok & loc_ok
    none = ~lat_ok & ~lon_ok & ~loc_ok
    lat_match = all_three & F.coalesce(F.col("text_latitude") == F.col("latitude"), F.lit(False))
    lon_match = all_three & F.coalesce(F.col("text_longitude") == F.col("longitude"), F.lit(False))
    return df.agg(
        F.count_if(all_three).alias("all_three"),
        F.count_if(all_three | none).alias("all_or_none"),
        F.count_if(F.col("latitude") == 0).alias("zero_latitude"),
        F.count_if(F.col("text_latitude").isNotNull()).alias("parsable"),
        F.count_if(lat_match).alias("lat_match"),
        F.count_if(lon_match).alias("lon_match"),
        F.count_if(lat_match & lon_match).alias("both_match"),
    )


def coordinate_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current crash whose location text disagrees with its stored coordinates."""
    df = geo.with_text_point(current_crashes(spark, data_dir))
    all_three = geo.finite("latitude") & geo.finite("longitude") & F.col("location").isNotNull()
    same = F.coalesce(
        (F.col("text_latitude") == F.col("latitude")) & (F.col("text_longitude") == F.col("longitude")), F.lit(False)
    )
    return df.filter(all_three & ~same).select(
        "collision_id", "latitude", "longitude", "location", "text_latitude", "text_longitude"
    )


def coordinate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current crash with coordinates outside the city box, impossible on Earth, or at zero."""
    df = current_crashes(spark, data_dir).filter(geo.finite("latitude") & geo.finite("longitude"))
    lat, lon = F.col("latitude"), F.col("longitude")
    outside = ~(lat.between(BOX.lat_min, BOX.lat_max) & lon.between(BOX.lon_min, BOX.lon_max))
    impossible = (F.abs(lat) > 90) | (F.abs(lon) > 180) | (lat == 0) | (lon == 0)
    return df.select(
        "collision_id", "latitude", "longitude", outside.alias("outside_box"), impossible.alias("impossible")
    ).filter(F.col("outside_box") | F.col("impossible"))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_crashes(spark, data_dir).filter(geo.finite("latitude") & geo.finite("longitude"))


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes sharing an exact coordinate pair, the number of such pairs and the largest group."""
    groups = _located(spark, data_dir).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    shared = groups.filter(F.col("n") >= 2)
    return shared.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("shared_rows"),
        F.count(F.lit(1)).alias("shared_pairs"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("largest_group"),
    )


def location_hotspots(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most repeated exact coordinates with the streets and borough of the lowest-id crash there."""
    first = F.min_by(F.struct("on_street_name", "cross_street_name", "borough"), F.col("collision_id"))
    groups = _located(spark, data_dir).groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("crashes"), first.alias("_f")
    )
    top = groups.orderBy(F.col("crashes").desc(), "latitude", "longitude").limit(k)
    w = Window.orderBy(F.col("crashes").desc(), "latitude", "longitude")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "latitude",
        "longitude",
        "crashes",
        F.col("_f.on_street_name").alias("on_street_name"),
        F.col("_f.cross_street_name").alias("cross_street_name"),
        F.col("_f.borough").alias("borough"),
    )


def location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rounded point of geo-valid crashes: crashes, distinct boroughs and zips, first coordinates."""
    return geo.location_groups(geo_valid(current_crashes(spark, data_dir)))


def location_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded points where crashes disagree on borough or zip, ranked by crash count per column.

    Points are ranked within bands of equal crash count and near latitude; a band's
    start is the number of points in the bands before it. So no task ranks them all.
    """
    groups = location_groups(spark, data_dir)
    long = groups.select(
        "lat5",
        "lon5",
        "crashes",
        F.explode(
            F.array(
                F.struct(F.lit("borough").alias("column_name"), F.col("boroughs").alias("values")),
                F.struct(F.lit("zip_code").alias("column_name"), F.col("zips").alias("values")),
            )
        ).alias("e"),
    ).select("e.column_name", "lat5", "lon5", "crashes", "e.values")
    conflicts = long.filter(F.size("values") > 1)
    band = ["column_name", "crashes", "_band"]
    banded = conflicts.withColumn("_band", F.floor(F.col("lat5") * 100))
    earlier = Window.partitionBy("column_name").orderBy(F.col("crashes").desc(), "_band").rowsBetween(Window.unboundedPreceding, -1)
    starts = banded.groupBy(*band).agg(F.count(F.lit(1)).alias("_n")).select(*band, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*band).orderBy("lat5", "lon5"))
    ranked = banded.withColumn("_place", place).join(starts, band)
    return ranked.select(*conflicts.columns, (F.col("_start") + F.col("_place")).cast("int").alias("rank"))


def location_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of crashes with at least one, and none, of each location field group."""
    return completeness(
        current_crashes(spark, data_dir),
        {
            "all_location": LOCATION_FIELDS,
            "non_coordinate": ["borough", "zip_code", *STREETS],
            "streets": STREETS,
        },
    )


def street_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per present/absent pattern of on, cross and off street (all 8 patterns)."""
    return presence_patterns(current_crashes(spark, data_dir), STREETS, ["on_present", "cross_present", "off_present"])


def vehicles_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by number of recorded vehicle slots, 0 to 5 (before any slot is filled)."""
    df = current_crashes(spark, data_dir)
    n = sum((F.col(c).isNotNull().cast("int") for c in VEHICLE_TYPES), F.lit(0))
    counts = df.groupBy(n.alias("vehicles")).agg(F.count(F.lit(1)).alias("crashes"))
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    grid = spark.range(len(VEHICLE_TYPES) + 1).select(F.col("id").cast("int").alias("vehicles"))
    out = grid.join(counts, "vehicles", "left").fillna(0, subset=["crashes"]).crossJoin(F.broadcast(total))
    return out.select("vehicles", "crashes", F.try_divide(F.col("crashes") * 100.0, F.col("_all")).alias("pct"))


def factor_recode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per factor slot (null counts as one) before and after standardizing.

    Only the distinct values of each slot are standardized and counted.
    """
    df = current_crashes(spark, data_dir)
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).alias("after")) for i, c in enumerate(CRASH_FACTORS)])
    values = recode.standardize_factors(df.select(F.inline(slots)).distinct(), ["after"])
    row = values.agg(
        *[F.count_if(F.col("slot") == i).alias(f"before__{i}") for i in range(len(CRASH_FACTORS))],
        *[F.count_distinct(F.when(F.col("slot") == i, F.struct("after"))).alias(f"after__{i}") for i in range(len(CRASH_FACTORS))],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"before__{i}").alias("before"), F.col(f"after__{i}").alias("after"))
        for i, c in enumerate(CRASH_FACTORS)
    ]
    out = row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    red = F.col("before") - F.col("after")
    return out.select(
        "column_name",
        "before",
        "after",
        red.alias("reduction"),
        F.when(F.col("before") > 0, red * 100.0 / F.col("before")).alias("reduction_pct"),
    )


def factor_specified_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factor slot: all crashes, 'Unspecified', the rest (nulls included) and nulls, with percentages."""
    df = current_crashes(spark, data_dir)
    row = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c) == "Unspecified").alias(f"u__{i}") for i, c in enumerate(CRASH_FACTORS)],
        *[F.count_if(F.col(c).isNull()).alias(f"n__{i}") for i, c in enumerate(CRASH_FACTORS)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"u__{i}").alias("unspecified"), F.col(f"n__{i}").alias("nulls"))
        for i, c in enumerate(CRASH_FACTORS)
    ]
    out = row.select("_total", F.explode(F.array(*entries)).alias("e")).select("_total", "e.*")
    spec = F.col("_total") - F.col("unspecified")
    return out.select(
        "column_name",
        F.col("_total").alias("total"),
        "unspecified",
        spec.alias("specified"),
        "nulls",
        F.try_divide(F.col("unspecified") * 100.0, F.col("_total")).alias("unspecified_pct"),
        F.try_divide(spec * 100.0, F.col("_total")).alias("specified_pct"),
    )
