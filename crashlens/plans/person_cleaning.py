"""The person cleaning job and the steps it is made of.

Order: current versions; strict timestamp parse; role derivation; invalid ages
nulled and every missing age drawn from the valid ages; sex default; rule fill
of emotional status; group draws for five labels; mode fill; safety grouping.
No row is dropped. Draws are repeatable for a seed on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_crash_datetime
from crashlens.operators import impute, recode
from crashlens.schemas import CLEAN_PERSON_COLUMNS, PERSON_LABELS
from crashlens.session import output_dir
from crashlens.sources.feeds import current_persons, table_path
from crashlens.sources.published import published_table

GROUP = ["person_type", "person_injury"]
# Labels that take the overall mode after the group draws; emotional status
# takes the fixed text 'unknown' instead.
MODE_FILLED = ["ejection", "bodily_injury", "position_in_vehicle", "complaint"]


def strict_datetime(date_col: str = "crash_date", time_col: str = "crash_time", key: str = "unique_id") -> Column:
    """Parsed timestamp; an unparsable row fails the job with its key in the message."""
    parsed = parse_crash_datetime(date_col, time_col)
    message = F.concat(F.lit("unparsable crash date or time for unique_id "), F.col(key).cast("string"))
    return F.when(parsed.isNull(), F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def with_roles(df: DataFrame) -> DataFrame:
    """``ped_role`` by the first matching rule, with ``role_overwritten``."""
    return df.withColumn("role_overwritten", recode.role_overwritten()).withColumn("ped_role", recode.derived_role())


def impute_ages(df: DataFrame, seed: int = 42, flag: str | None = None) -> DataFrame:
    """Invalid ages become null, then every missing age is drawn from the valid ages."""
    df = df.withColumn("person_age", recode.valid_age("person_age"))
    return impute.impute_from_donors(df, "person_age", "unique_id", seed=seed, flag=flag)


def impute_labels(df: DataFrame, seed: int = 42) -> DataFrame:
    """Rules, group draws and mode fill for the five person labels.

    The donor intervals of all five labels come from one aggregation of the
    same input (after the emotional status rules).
    """
    base = df.withColumn("emotional_status", recode.emotional_status_rules())
    out = impute.impute_from_donors(base, PERSON_LABELS, "unique_id", GROUP, seed=seed)
    out = impute.fill_with_modes(out, MODE_FILLED)
    return out.withColumn("emotional_status", F.coalesce(F.col("emotional_status"), F.lit("unknown")))


def clean_frame(current: DataFrame, seed: int = 42) -> DataFrame:
    """The clean person table as a lazy plan (no write)."""
    df = current.withColumn("crash_datetime", strict_datetime())
    df = with_roles(df)
    df = impute_ages(df, seed)
    df = df.withColumn("person_sex", F.coalesce(F.col("person_sex"), F.lit("U")))
    df = impute_labels(df, seed)
    df = recode.group_safety_equipment(df)
    return df.select(*CLEAN_PERSON_COLUMNS)


def clean_person_table(spark: SparkSession, data_dir: str, seed: int = 42, rebuild: bool = False) -> DataFrame:
    """The published clean person table (built from the feed when not yet written)."""
    return published_table(
        spark,
        "clean_persons",
        [table_path(data_dir, "person_reports")],
        lambda: clean_frame(current_persons(spark, data_dir), seed),
        params=(str(seed),),
        rebuild=rebuild,
    ).select(*CLEAN_PERSON_COLUMNS)


def clean_persons(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Run the person cleaning job: publish the clean table and write its imputation audit."""
    from crashlens.plans.profiles import person_imputation_audit

    out = output_dir(spark, "clean_persons_audits", data_dir, str(seed))
    current = current_persons(spark, data_dir)
    clean = clean_person_table(spark, data_dir, seed, rebuild=True)
    person_imputation_audit(current, clean).write.mode("overwrite").parquet(f"{out}/imputation_audit")
    return clean


def derive_person_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current person's derived role and whether a recorded role was overwritten."""
    df = with_roles(current_persons(spark, data_dir))
    return df.select("unique_id", "ped_role", F.col("role_overwritten").alias("overwritten"))


def impute_person_age(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each current person's age: valid ages kept, others drawn from the valid-age distribution."""
    df = impute_ages(current_persons(spark, data_dir).select("unique_id", "person_age"), seed, flag="imputed")
    return df.select("unique_id", "person_age", "imputed")


def impute_person_labels(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The five person labels after rules, same-group draws and mode fill."""
    cols = ["unique_id", *GROUP, *PERSON_LABELS]
    df = impute_labels(current_persons(spark, data_dir).select(*cols), seed)
    return df.select("unique_id", *PERSON_LABELS)


def group_safety_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current person's safety equipment group."""
    df = current_persons(spark, data_dir).select("unique_id", "safety_equipment")
    return recode.group_safety_equipment(df)


def combine_person_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current person's two factors as one grouped label in slot order."""
    return current_persons(spark, data_dir).select(
        "unique_id", recode.combined_person_factor().alias("contributing_factor")
    )


def person_factor_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned labels of both person factor slots."""
    from crashlens.functions.text import strip

    df = current_persons(spark, data_dir)
    labels = df.select(F.explode(F.array("contributing_factor_1", "contributing_factor_2")).alias("label"))
    labels = labels.filter(F.col("label").isNotNull()).select(strip("label").alias("label"))
    labels = labels.filter((F.col("label") != "") & (F.col("label") != "Unspecified"))
    fixed = F.when(F.col("label") == "Illnes", F.lit("Illness")).otherwise(F.col("label"))
    return labels.select(fixed.alias("label")).distinct()
