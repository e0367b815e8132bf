"""Feed ingestion: declared-schema reads, validation, current versions and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import nan_to_null
from crashlens.functions.timeparse import combine_date_time, parse_crash_date, parse_crash_time
from crashlens.plans.person_cleaning import strict_datetime
from crashlens.schemas import CRASH_REPORTS
from crashlens.session import output_dir
from crashlens.sources.feeds import current_crashes, current_persons, read_crash_reports
from crashlens.sources.keyed import KeyedTable


def validated_crashes(current: DataFrame) -> DataFrame:
    """Current crashes with ``crash_datetime`` and a ``reason`` (null when the row is good)."""
    parsed = current.withColumns({"_date": parse_crash_date("crash_date"), "_secs": parse_crash_time("crash_time")})
    date_ok, time_ok = F.col("_date").isNotNull(), F.col("_secs").isNotNull()
    reason = (
        F.when(~date_ok & ~time_ok, F.lit("invalid crash_date and crash_time"))
        .when(~date_ok, F.lit("invalid crash_date"))
        .when(~time_ok, F.lit("invalid crash_time"))
    )
    return parsed.withColumns(
        {"crash_datetime": combine_date_time(F.col("_date"), F.col("_secs")), "reason": reason}
    ).drop("_date", "_secs")


INGESTED_CRASH_COLUMNS = [
    "collision_id",
    "crash_datetime",
    *[f.name for f in CRASH_REPORTS.fields if f.name not in ("collision_id", "crash_date", "crash_time")],
]


def ingest_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current version of every crash whose date and time are valid; quarantine the rest.

    The current version is chosen before validation, so an older valid
    version never replaces a bad current one. Outputs (in a new folder for
    each run): ``current`` and ``quarantine``
    (collision_id, crash_date, crash_time, reason) under the shared folder.
    """
    out = output_dir(spark, "ingest_crash_reports", data_dir)
    checked = validated_crashes(current_crashes(spark, data_dir)).withColumns(
        {"latitude": nan_to_null("latitude"), "longitude": nan_to_null("longitude")}
    )
    checked.filter(F.col("reason").isNotNull()).select("collision_id", "crash_date", "crash_time", "received_at", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    checked.filter(F.col("reason").isNull()).select(*INGESTED_CRASH_COLUMNS).write.mode("overwrite").parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def ingest_person_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current version of every person record with a strictly parsed crash timestamp.

    A current row whose date or time does not parse fails the run, naming its
    unique_id. person_age NaN becomes null.
    """
    out = output_dir(spark, "ingest_person_reports", data_dir)
    cur = current_persons(spark, data_dir)
    cols = ["unique_id", "collision_id", "crash_datetime"] + [
        c for c in cur.columns if c not in ("unique_id", "collision_id", "crash_date", "crash_time")
    ]
    published = cur.withColumns({"crash_datetime": strict_datetime(), "person_age": nan_to_null("person_age")})
    published.select(*cols).write.mode("overwrite").parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def merge_crash_updates(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the crash feed into a keyed table one batch at a time, newest batch first.

    Batches are contiguous ranges of received years. A stored row is replaced
    only by a version with a greater received_at, so batch order, repeats and
    re-merging a batch after a stop never change the result: the table ends
    as each crash's latest version.
    """
    feed = read_crash_reports(spark, data_dir)
    root = output_dir(spark, "merge_crash_updates", data_dir)
    table = KeyedTable(spark, f"{root}/run-{KeyedTable.new_run_id()}", "collision_id", "received_at")
    table.reset(feed.schema)
    years = sorted(r[0] for r in feed.select(F.year("received_at").alias("y")).distinct().collect() if r[0] is not None)
    size = max(1, -(-len(years) // batches))
    groups = [years[i : i + size] for i in range(0, len(years), size)]
    for group in reversed(groups):
        table.merge(feed.filter(F.year("received_at").isin(group)), batch_id=f"years-{group[0]}-{group[-1]}")
    return table.read()

