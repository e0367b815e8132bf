"""The crash cleaning job and the steps it is made of.

Order of the job: current versions; drop crashes with no location field;
drop the (0, 0) point; keep the city box; clean zip text; fill borough and
zip from other crashes at the same rounded point; default the rest; recode
factors; parse the timestamp; fill streets, vehicle slots and totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import clean_zip
from crashlens.functions.timeparse import parse_crash_datetime
from crashlens.operators import geo, recode
from crashlens.operators.profile import missing_profile
from crashlens.schemas import CLEAN_CRASH_COLUMNS, CLEAN_CRASHES, LOCATION_FIELDS, VEHICLE_TYPES
from crashlens.session import output_dir
from crashlens.sources.feeds import current_crashes, table_path
from crashlens.sources.published import published_table


def geo_valid(current: DataFrame) -> DataFrame:
    """Current crashes kept by the three geographic filters, with zip text cleaned."""
    kept = geo.within_box(geo.drop_zero_point(geo.drop_all_null(current, LOCATION_FIELDS)))
    return kept.withColumn("zip_code", clean_zip("zip_code"))


def located_labels(current: DataFrame) -> DataFrame:
    """Geo-valid crashes with borough and zip filled by location (flags ``borough_filled``, ``zip_code_filled``)."""
    keyed = geo.with_location_key(geo_valid(current))
    return geo.impute_by_location(keyed, ["borough", "zip_code"])


def clean_frame(current: DataFrame) -> DataFrame:
    """The clean crash table as a lazy plan (no write)."""
    df = located_labels(current)
    df = recode.fill_constants(df, {"borough": "Unknown", "zip_code": "-1"})
    df = recode.standardize_factors(df)
    df = df.withColumn("crash_datetime", parse_crash_datetime("crash_date", "crash_time"))
    df = recode.fill_streets(df)
    df = recode.fill_constants(df, {c: "Unknown" for c in VEHICLE_TYPES})
    df = recode.fill_casualty_totals(df)
    return df.select(*CLEAN_CRASH_COLUMNS)


def clean_crash_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The published clean crash table (built from the feed when not yet written)."""
    table = published_table(
        spark,
        "clean_crashes",
        [table_path(data_dir, "crash_reports")],
        lambda: clean_frame(current_crashes(spark, data_dir)),
        rebuild=rebuild,
    )
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in CLEAN_CRASHES.fields])


def clean_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crash cleaning job: write the clean table and its audits, return the table.

    The clean table is published in the shared folder. Beside it the job
    writes ``retention`` (rows removed per rule; removed plus kept equals the
    input, checked here) and ``missing_before`` / ``missing_after`` (null
    profiles of the current and the clean table).
    """
    from crashlens.plans.crash_audits import retention_audit

    out = output_dir(spark, "clean_crashes_audits", data_dir)
    current = current_crashes(spark, data_dir)
    clean = clean_crash_table(spark, data_dir, rebuild=True)
    retention = retention_audit(current)
    retention.write.mode("overwrite").parquet(f"{out}/retention")
    stored = spark.read.parquet(f"{out}/retention")
    rules = stored.orderBy("rule_order").collect()
    removed, remaining = sum(r["removed"] for r in rules), rules[-1]["remaining"]
    if removed + remaining != current.count() or remaining != clean.count():
        raise RuntimeError("crash row accounting does not balance: removed plus kept differs from the input")
    missing_profile(current, "crashes_current").write.mode("overwrite").parquet(f"{out}/missing_before")
    missing_profile(clean, "crashes_clean").write.mode("overwrite").parquet(f"{out}/missing_after")
    return clean


def impute_location_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough and zip of geo-valid crashes filled from the lowest-id known crash at the same rounded point."""
    df = located_labels(current_crashes(spark, data_dir))
    return df.select(
        "collision_id",
        "borough",
        "zip_code",
        F.col("borough_filled").alias("borough_filled"),
        F.col("zip_code_filled").alias("zip_filled"),
    )


def fill_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street names of every current crash with off street moved into on street and placeholders filled."""
    return recode.fill_streets(current_crashes(spark, data_dir)).select(
        "collision_id", "on_street_name", "cross_street_name", "off_street_name"
    )


def fill_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured and killed totals of every current crash, null totals replaced by the sum of their parts."""
    return recode.fill_casualty_totals(current_crashes(spark, data_dir)).select(
        "collision_id", "number_of_persons_injured", "number_of_persons_killed"
    )


def standardize_crash_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five factor slots of every current crash after one lookup in the crash-factor table."""
    from crashlens.schemas import CRASH_FACTORS

    return recode.standardize_factors(current_crashes(spark, data_dir)).select("collision_id", *CRASH_FACTORS)


def parse_crash_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current crash's date and time text as one zone-free timestamp (null when unparsable)."""
    return current_crashes(spark, data_dir).select(
        "collision_id", parse_crash_datetime("crash_date", "crash_time").alias("crash_datetime")
    )


def deaths_per_100_crashes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100 geo-valid crashes by borough (location-filled, rest 'Unknown'), ranked."""
    from pyspark.sql import Window

    df = recode.fill_constants(located_labels(current_crashes(spark, data_dir)), {"borough": "Unknown"})
    agg = df.groupBy("borough").agg(
        F.count("collision_id").alias("crashes"),
        F.coalesce(F.sum("number_of_persons_killed"), F.lit(0)).cast("long").alias("killed"),
    )
    agg = agg.withColumn("deaths_per_100", F.col("killed") * 100.0 / F.col("crashes"))
    w = Window.orderBy(F.col("deaths_per_100").desc(), F.col("borough"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))

