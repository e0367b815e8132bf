"""Joining crashes to persons, reconciling casualty counts and publishing typed tables.

The person table is the large side and one bulk-linked crash can hold a tenth
of all person rows, so every person-to-crash join goes through
``join_many_to_one``, which salts hot crash ids over many tasks.
Per-crash person counts are partial-aggregated before they meet the crash
table, so reconciliation never shuffles person rows by crash id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.draws import seeded_hash
from crashlens.operators.joins import join_many_to_one
from crashlens.operators.profile import round_half_up
from crashlens.operators.recode import combined_person_factor
from crashlens.plans.crash_cleaning import clean_crash_table
from crashlens.plans.person_cleaning import clean_person_table
from crashlens.schemas import CLEAN_CRASH_COLUMNS, CLEAN_CRASHES, COUNTERS
from crashlens.session import output_dir
from crashlens.sources.feeds import current_crashes, current_persons, table_path
from crashlens.sources.published import published_table

KEY = "collision_id"


def lead_with(df: DataFrame, first: list[str]) -> DataFrame:
    """``df`` with the ``first`` columns leading, in that order, and every other column after them."""
    return df.select(*first, *[c for c in df.columns if c not in first])


# Leading columns of the published join-level tables.
JOIN_LEAD = [KEY, "unique_id", "crash_date", "crash_time", "borough", "number_of_persons_injured", "number_of_persons_killed", "person_type", "person_injury", "person_age"]
DROP_LEAD = [KEY, "unique_id", "person_injury", "number_of_persons_injured", "number_of_persons_killed"]
INTEGRATED_LEAD = [
    KEY, "crash_datetime", "borough", "zip_code", "number_of_persons_injured", "number_of_persons_killed", "unique_id",
    "person_type", "person_injury", "person_age", "person_sex", "ped_role", "safety_equipment", "contributing_factor",
]
SERVING_LEAD = [
    KEY, "unique_id", "crash_datetime", "borough", "latitude", "longitude", "number_of_persons_injured",
    "number_of_persons_killed", "person_age", "person_injury",
]


def join_persons_to_crashes(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Inner join, one row per person with its crash's columns first; null ids never match."""
    person_cols = [c for c in persons.columns if c != KEY]
    joined = join_many_to_one(persons.filter(F.col(KEY).isNotNull()), crashes, KEY, "inner")
    return joined.select(*crashes.columns, *person_cols)


def join_crashes_persons_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    crashes = current_crashes(spark, data_dir).drop("received_at")
    persons = current_persons(spark, data_dir).drop("crash_date", "crash_time", "received_at")
    return join_persons_to_crashes(crashes, persons)


def join_crashes_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current crash inner-joined to its current persons, one row per person."""
    return lead_with(join_crashes_persons_frame(spark, data_dir), JOIN_LEAD)


def person_counts(persons: DataFrame) -> DataFrame:
    """Per crash id: Injured rows, Killed rows, rows with a known injury, and all rows."""
    inj = F.col("person_injury")
    return (
        persons.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count_if(inj == "Injured").alias("injured_rows"),
            F.count_if(inj == "Killed").alias("killed_rows"),
            F.count(inj).alias("known_rows"),
            F.count(F.lit(1)).alias("person_rows"),
        )
    )


def reconcile(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash present on both sides: counted vs reported injured and killed, with match flags."""
    counts = person_counts(persons)
    totals = crashes.select(
        KEY,
        F.col("number_of_persons_injured").alias("reported_injured"),
        F.col("number_of_persons_killed").alias("reported_killed"),
    )
    j = counts.join(totals, KEY, "inner")
    inj_match = F.coalesce(F.col("injured_rows") == F.col("reported_injured"), F.lit(False))
    kil_match = F.coalesce(F.col("killed_rows") == F.col("reported_killed"), F.lit(False))
    return j.select(
        KEY,
        "injured_rows",
        "killed_rows",
        "known_rows",
        "reported_injured",
        "reported_killed",
        inj_match.alias("injured_match"),
        kil_match.alias("killed_match"),
        (inj_match & kil_match).alias("both_match"),
        (F.col("injured_rows") - F.col("reported_injured")).alias("injured_diff"),
        (F.col("killed_rows") - F.col("reported_killed")).alias("killed_diff"),
    )


def reconcile_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(current_crashes(spark, data_dir), current_persons(spark, data_dir))


def reconcile_casualty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined crash: Injured and Killed person rows against the reported totals."""
    return reconcile_current(spark, data_dir)


def summarize_reconciliation(recon: DataFrame) -> DataFrame:
    row = recon.agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if("injured_match").alias("m_injured"),
        F.count_if("killed_match").alias("m_killed"),
        F.count_if("both_match").alias("m_both"),
    )
    entries = [F.struct(F.lit(m).alias("measure"), F.col(f"m_{m}").alias("matches")) for m in ("injured", "killed", "both")]
    out = row.select("crashes", F.explode(F.array(*entries)).alias("e")).select("e.measure", "crashes", "e.matches")
    return out.select(
        "measure",
        "crashes",
        "matches",
        (F.col("crashes") - F.col("matches")).alias("anomalies"),
        F.try_divide(F.col("matches") * 100.0, F.col("crashes")).alias("match_pct"),
    )


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined crashes matching their injured totals, killed totals and both, with percentages."""
    return summarize_reconciliation(reconcile_current(spark, data_dir))


def reconciliation_diffs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Frequency of the k smallest counted-minus-reported differences per measure."""
    recon = reconcile_current(spark, data_dir)
    long = recon.select(
        F.explode(
            F.array(
                F.struct(F.lit("injured").alias("measure"), F.col("injured_diff").alias("diff")),
                F.struct(F.lit("killed").alias("measure"), F.col("killed_diff").alias("diff")),
            )
        ).alias("e")
    ).select("e.*").filter(F.col("diff").isNotNull())
    counts = long.groupBy("measure", "diff").agg(F.count(F.lit(1)).alias("crashes"))
    w = Window.partitionBy("measure")
    ranked = counts.withColumn("_all", F.sum("crashes").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy("diff"))
    )
    return ranked.filter(F.col("_r") <= k).select(
        "measure", "diff", "crashes", (F.col("crashes") * 100.0 / F.col("_all")).alias("pct")
    )


def consistent_crashes(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes whose person rows agree with both reported totals (or that have no person rows)."""
    bad = reconcile(crashes, persons).filter(~F.col("both_match")).select(KEY)
    return crashes.join(bad, KEY, "left_anti")


def drop_inconsistent_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rows of consistent crashes only; every row of a crash that fails either match is removed.

    The crash side is filtered before the one join, so no second pass over
    the joined rows is needed. Row accounting (crashes and rows removed and
    kept) is written to the shared folder.
    """
    crashes = current_crashes(spark, data_dir).drop("received_at")
    persons = current_persons(spark, data_dir).drop("crash_date", "crash_time", "received_at")
    out = output_dir(spark, "drop_inconsistent_crashes", data_dir)
    removal_accounting(crashes, persons).write.mode("overwrite").parquet(f"{out}/accounting")
    return lead_with(join_persons_to_crashes(consistent_crashes(crashes, persons), persons), DROP_LEAD)


def removal_accounting(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """One row: joined crashes and person rows removed by the consistency rule, and those kept."""
    counts = person_counts(persons).select(KEY, "person_rows")
    flags = reconcile(crashes, persons).select(KEY, "both_match").join(counts, KEY)
    return flags.agg(
        F.count_if(~F.col("both_match")).alias("removed_crashes"),
        F.coalesce(F.sum(F.when(~F.col("both_match"), F.col("person_rows"))), F.lit(0)).cast("long").alias("removed_rows"),
        F.count_if(F.col("both_match")).alias("kept_crashes"),
        F.coalesce(F.sum(F.when(F.col("both_match"), F.col("person_rows"))), F.lit(0)).cast("long").alias("kept_rows"),
    )


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the crash-person join, its expansion and matched shares, from per-key counts."""
    crashes = current_crashes(spark, data_dir).select(KEY)
    persons = current_persons(spark, data_dir).select(KEY)
    per_key = persons.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    crash_keys = crashes.groupBy(KEY).agg(F.count(F.lit(1)).alias("c"))
    matched = per_key.join(crash_keys, KEY, "inner")
    m = matched.agg(
        F.coalesce(F.sum(F.col("n") * F.col("c")), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("matched_crashes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("_joined_persons"),
    )
    sizes = crashes.agg(F.count(F.lit(1)).alias("crash_rows")).crossJoin(persons.agg(F.count(F.lit(1)).alias("person_rows")))
    out = sizes.crossJoin(m)
    return out.select(
        "crash_rows",
        "person_rows",
        "joined_rows",
        F.try_divide(F.col("joined_rows").cast("double"), F.col("crash_rows")).alias("expansion"),
        "matched_crashes",
        F.try_divide(F.col("matched_crashes") * 100.0, F.col("crash_rows")).alias("matched_crash_pct"),
        F.try_divide(F.col("_joined_persons") * 100.0, F.col("person_rows")).alias("matched_person_pct"),
    )


def crash_person_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys, distinct keys, keys on both sides and on one side only, and the match rate.

    Intersection and both differences come from one shuffle: both sides'
    keys are unioned with side flags and grouped by key.
    """
    c = current_crashes(spark, data_dir).select(KEY, F.lit(1).alias("_c"), F.lit(0).alias("_p"))
    p = current_persons(spark, data_dir).select(KEY, F.lit(0).alias("_c"), F.lit(1).alias("_p"))
    both = c.unionByName(p)
    nulls = both.filter(F.col(KEY).isNull()).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("crash_null_keys"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("person_null_keys"),
    )
    keys = both.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max("_c").alias("in_c"), F.max("_p").alias("in_p"))
    k = keys.agg(
        F.count_if(F.col("in_c") == 1).alias("crash_keys"),
        F.count_if(F.col("in_p") == 1).alias("person_keys"),
        F.count_if((F.col("in_c") == 1) & (F.col("in_p") == 1)).alias("common"),
        F.count_if((F.col("in_c") == 1) & (F.col("in_p") == 0)).alias("crash_only"),
        F.count_if((F.col("in_c") == 0) & (F.col("in_p") == 1)).alias("person_only"),
    )
    out = nulls.crossJoin(k)
    return out.select(
        "crash_null_keys",
        "person_null_keys",
        "crash_keys",
        "person_keys",
        "common",
        "crash_only",
        "person_only",
        F.when(F.col("crash_keys") > 0, round_half_up(F.col("common") * 100.0 / F.col("crash_keys"))).alias(
            "match_rate_pct"
        ),
    )


def persons_for_integration(persons: DataFrame) -> DataFrame:
    """Clean persons prepared for the join: combined factor, injury recode, unused columns dropped."""
    p = persons.withColumn("contributing_factor", combined_person_factor())
    p = p.withColumn("person_injury", F.when(F.col("person_injury") == "Unspecified", F.lit("Safe")).otherwise(F.col("person_injury")))
    return p.drop("crash_datetime", "contributing_factor_1", "contributing_factor_2", "ped_action", "ped_location", "received_at")


def integrate(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Clean crashes joined to prepared clean persons, keeping only crashes whose rows match their totals."""
    p = persons_for_integration(persons)
    keep = consistent_crashes(crashes, p)
    return join_persons_to_crashes(keep.select(*CLEAN_CRASH_COLUMNS), p)


def _feeds(data_dir: str) -> list[str]:
    return [table_path(data_dir, "crash_reports"), table_path(data_dir, "person_reports")]


def integrated_table(spark: SparkSession, data_dir: str, seed: int = 42, rebuild: bool = False) -> DataFrame:
    """The published integrated table (built from the published clean tables when not yet written)."""
    return published_table(
        spark,
        "integrated",
        _feeds(data_dir),
        lambda: integrate(clean_crash_table(spark, data_dir), clean_person_table(spark, data_dir, seed)),
        params=(str(seed),),
        rebuild=rebuild,
    )


def integrate_crashes_persons(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Run the integration job: publish the integrated table, write its join audit and reconciliation summary."""
    out = output_dir(spark, "integrate_audits", data_dir, str(seed))
    crashes = clean_crash_table(spark, data_dir)
    persons = persons_for_integration(clean_person_table(spark, data_dir, seed))
    summarize_reconciliation(reconcile(crashes, persons)).write.mode("overwrite").parquet(
        f"{out}/reconciliation_summary"
    )
    result = integrated_table(spark, data_dir, seed, rebuild=True)
    counts = result.agg(F.count(F.lit(1)).alias("joined_rows"))
    audit = crashes.agg(F.count(F.lit(1)).alias("crash_rows")).crossJoin(
        persons.agg(F.count(F.lit(1)).alias("person_rows"))
    ).crossJoin(counts).withColumn("expansion", F.try_divide(F.col("joined_rows").cast("double"), F.col("crash_rows")))
    audit.write.mode("overwrite").parquet(f"{out}/join_audit")
    return lead_with(result, INTEGRATED_LEAD)


_SMALLINT = ["person_age", *COUNTERS]


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest integer type holding each integer column of the integrated table (floats stay float)."""
    df = integrated_table(spark, data_dir)
    from pyspark.sql.types import ByteType, DoubleType, FloatType, IntegerType, LongType, ShortType

    ints = (ByteType, ShortType, IntegerType, LongType)
    cols = [
        f
        for f in df.schema.fields
        if f.name not in (KEY, "unique_id") and isinstance(f.dataType, (*ints, FloatType, DoubleType))
    ]
    row = df.agg(*[F.min(f.name).cast("double").alias(f"mn__{i}") for i, f in enumerate(cols)], *[
        F.max(f.name).cast("double").alias(f"mx__{i}") for i, f in enumerate(cols)
    ])
    entries = []
    for i, f in enumerate(cols):
        mn, mx = F.col(f"mn__{i}"), F.col(f"mx__{i}")
        if isinstance(f.dataType, ints) and f.name != "person_age":
            t = (
                F.when(mn.isNull() | ((mn >= -128) & (mx <= 127)), F.lit("tinyint"))
                .when((mn >= -32768) & (mx <= 32767), F.lit("smallint"))
                .when((mn >= -2147483648) & (mx <= 2147483647), F.lit("int"))
                .otherwise(F.lit("bigint"))
            )
        else:
            t = F.lit("float")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), mn.alias("min_value"), mx.alias("max_value"), t.alias("narrow_type")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _checked_cast(c: str, dtype: str, lo: int, hi: int):
    v = F.col(c)
    message = F.concat(F.lit(f"value does not fit {dtype} in column {c}: "), v.cast("string"))
    return F.when(v.isNull() | v.between(lo, hi), v.cast(dtype)).otherwise(F.raise_error(message).cast(dtype)).alias(c)


def serving_frame(integrated: DataFrame) -> DataFrame:
    """The integrated table typed for serving: location text and off street dropped, narrow numbers.

    Counters and age become smallint, coordinates float, ids bigint, the
    timestamp stays zone-free and everything else is text. A value that does
    not fit fails the job instead of wrapping.
    """
    df = integrated.drop("location", "off_street_name")
    cols = []
    for f in df.schema.fields:
        if f.name in _SMALLINT:
            cols.append(_checked_cast(f.name, "smallint", -32768, 32767))
        elif f.name in ("latitude", "longitude"):
            cols.append(F.col(f.name).cast("float").alias(f.name))
        elif f.name in (KEY, "unique_id"):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        elif f.name == "crash_datetime":
            cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def serving_table(spark: SparkSession, data_dir: str, seed: int = 42, rebuild: bool = False) -> DataFrame:
    """The published serving table, stored partitioned by year of the crash timestamp.

    Year partitions let date-bounded reports prune whole folders. Each task writes
    the years of its part of the integrated table, so rows are not shuffled again and
    a large year is spread over many files.
    """

    def build() -> DataFrame:
        return serving_frame(integrated_table(spark, data_dir, seed)).withColumn("year", F.year("crash_datetime"))

    table = published_table(
        spark,
        "serving",
        _feeds(data_dir),
        build,
        params=(str(seed),),
        partition_by=["year"],
        rebuild=rebuild,
    )
    return table.drop("year")


def seeded_sample(df: DataFrame, n: int, seed: int, key: str = "unique_id") -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of the key (layout-independent).

    A global order-by-limit runs as a per-task top-n plus a final merge, so
    only n rows per task move.
    """
    h = seeded_hash(seed, "sample", key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def build_serving_table(spark: SparkSession, data_dir: str, seed: int = 42, sample_rows: int = 10_000) -> DataFrame:
    """Type the integrated table, write it partitioned by year and write a seeded fixed-size sample."""
    out = output_dir(spark, "serving_sample", data_dir, str(seed), str(sample_rows))
    stored = serving_table(spark, data_dir, seed, rebuild=True)
    seeded_sample(stored, sample_rows, seed).write.mode("overwrite").parquet(out)
    return lead_with(stored, SERVING_LEAD)


def casualty_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties by road user and outcome, once per person row and once per crash."""
    df = integrated_table(spark, data_dir)
    users = [("Pedestrian", "pedestrians"), ("Cyclist", "cyclist"), ("Motorist", "motorist")]
    sums = [
        F.coalesce(F.sum(f"number_of_{col}_{o.lower()}"), F.lit(0)).cast("long").alias(f"{u}|{o}")
        for u, col in users
        for o in ("Injured", "Killed")
    ]
    person = df.agg(*sums).withColumn("grain", F.lit("person"))
    per_crash = df.groupBy(KEY).agg(*[F.max(f"number_of_{col}_{o.lower()}").alias(f"number_of_{col}_{o.lower()}") for u, col in users for o in ("Injured", "Killed")])
    crash = per_crash.agg(*sums).withColumn("grain", F.lit("crash"))
    both = person.unionByName(crash)
    entries = [
        F.struct(F.lit(u).alias("road_user"), F.lit(o).alias("outcome"), F.col(f"`{u}|{o}`").alias("casualties"))
        for u, _ in users
        for o in ("Injured", "Killed")
    ]
    return both.select("grain", F.explode(F.array(*entries)).alias("e")).select("grain", "e.*")


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean crash table as headed CSV stage files and read it back with the declared schema."""
    from crashlens.sources.stage import read_stage_csv, write_stage_csv

    out = output_dir(spark, "stage_csv_round_trip", data_dir)
    write_stage_csv(clean_crash_table(spark, data_dir), f"{out}/clean_crashes_csv")
    return read_stage_csv(spark, f"{out}/clean_crashes_csv", CLEAN_CRASHES)
