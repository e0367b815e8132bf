"""Streaming versions of the crash and person feeds.

The feeds are consumed with Structured Streaming's file source from a landing
folder, in arrival order, a bounded number of files per micro-batch. State is
kept in versioned keyed tables written by ``foreachBatch``; each micro-batch's writes are
committed under its epoch id, so a batch replayed after a restart is applied
at most once, and a stop at any point resumes from the checkpoint without
losing or repeating a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions.timeparse import parse_crash_date
from crashlens.plans.integration import reconcile
from crashlens.schemas import CRASH_REPORTS, PERSON_REPORTS
from crashlens.sources.keyed import KeyedTable
from crashlens.session import scratch_dir


def land_in_arrival_order(feed: DataFrame, landing: str, slices: int = 12) -> int:
    """Write ``feed`` into ``landing`` as consecutive files ordered by ``received_at``.

    The received_at range is cut into ``slices`` consecutive ranges (quantile
    cut points, computed approximately in one pass). The feed is dealt into them
    once; then each range is written as its own folder, oldest first, so the file
    source sees them in arrival order. Returns the number of non-empty slices written.
    """
    spark = feed.sparkSession
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = feed.select(micros.alias("m")).approxQuantile("m", [i / slices for i in range(1, slices)], 0.001)
    cuts = sorted(set(int(c) for c in cuts if c is not None))
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(micros > F.lit(c), 1).otherwise(0)
    dealt = scratch_dir(spark, "arrival_slices")
    feed.withColumn("slice", bucket).write.partitionBy("slice").parquet(dealt)
    found = sorted(r["slice"] for r in spark.read.parquet(dealt).select("slice").distinct().collect())
    for written, i in enumerate(found):
        part = spark.read.schema(feed.schema).parquet(f"{dealt}/slice={i}")
        part.orderBy("received_at").write.mode("overwrite").parquet(f"{landing}/slice={written:05d}")
    return len(found)


def _stream(spark: SparkSession, landing: str, schema: StructType, batches: int = 12) -> DataFrame:
    """The files of ``landing`` as a stream, in about ``batches`` micro-batches.

    Every micro-batch reads keyed tables, so their number must not grow with the
    files that wait at the start.
    """
    waiting = len(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing).inputFiles())
    files_per_batch = max(1, -(-waiting // batches))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_crash_feed(spark: SparkSession, landing: str, table_root: str, checkpoint: str) -> KeyedTable:
    """Stream crash versions from ``landing`` into a keyed table of current versions (runs to the end)."""
    table = KeyedTable(spark, table_root, "collision_id", "received_at")
    table.reset(CRASH_REPORTS)

    def upsert(batch: DataFrame, epoch: int) -> None:
        if f"epoch{epoch}" in table.committed_batches():
            return
        table.merge(batch, batch_id=f"epoch{epoch}")

    q = (
        _stream(spark, landing, CRASH_REPORTS)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table


def stream_crash_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every crash after streaming the whole crash feed in arrival order."""
    from crashlens.sources.feeds import read_crash_reports

    root = scratch_dir(spark, "stream_crash_feed")
    land_in_arrival_order(read_crash_reports(spark, data_dir), f"{root}/landing")
    table = run_crash_feed(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint")
    return table.read()


def run_daily_counts(spark: SparkSession, landing: str, counts_root: str, checkpoint: str) -> KeyedTable:
    """Stream crash versions and keep crashes per current crash date in a versioned table.

    The current date of every crash is kept beside the counts. ``epoch`` is the
    micro-batch that last changed a date's count.
    """
    counts = KeyedTable(spark, counts_root, "crash_date", "epoch")
    counts.reset(StructType.fromDDL("crash_date date, crashes long, epoch long"))
    dates = KeyedTable(spark, f"{counts_root}/crashes", "collision_id", "received_at")
    dates.reset(StructType.fromDDL("collision_id long, received_at timestamp_ntz, crash_date date"))

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch{epoch}"
        if tag in counts.committed_batches():
            return
        if tag not in dates.committed_batches():
            dates.merge(batch, batch_id=tag)
        now = dates.read().filter(F.col("crash_date").isNotNull()).groupBy("crash_date").agg(F.count(F.lit(1)).alias("crashes"))
        old = counts.read().select("crash_date", F.col("crashes").alias("_old"), F.col("epoch").alias("_since"))
        since = F.when(F.col("crashes") == F.col("_old"), F.col("_since")).otherwise(F.lit(epoch).cast("long"))
        counts.replace(now.join(old, "crash_date", "left").select("crash_date", "crashes", since.alias("epoch")), batch_id=tag)

    versions = _stream(spark, landing, CRASH_REPORTS).select(
        "collision_id", "received_at", parse_crash_date("crash_date").alias("crash_date")
    )
    q = versions.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return counts


def stream_daily_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per current crash date after streaming the whole crash feed."""
    from crashlens.sources.feeds import read_crash_reports

    root = scratch_dir(spark, "stream_daily_crash_counts")
    land_in_arrival_order(read_crash_reports(spark, data_dir), f"{root}/landing")
    counts = run_daily_counts(spark, f"{root}/landing", f"{root}/counts", f"{root}/checkpoint")
    return counts.read().select("crash_date", "crashes")


_RECON_COLUMNS = ["collision_id", "injured_rows", "killed_rows", "reported_injured", "reported_killed", "injured_match", "killed_match"]


def run_reconciliation(spark: SparkSession, crash_landing: str, person_landing: str, root: str) -> KeyedTable:
    """Stream both feeds; keep current crashes and persons and each affected crash's reconciliation."""
    crashes = KeyedTable(spark, f"{root}/crashes", "collision_id", "received_at")
    persons = KeyedTable(spark, f"{root}/persons", "unique_id", "received_at")
    status = KeyedTable(spark, f"{root}/status", "collision_id", "epoch")
    crashes.reset(CRASH_REPORTS)
    persons.reset(PERSON_REPORTS)
    status.reset(StructType.fromDDL(
        "collision_id bigint, injured_rows bigint, killed_rows bigint, reported_injured int, reported_killed int, "
        "injured_match boolean, killed_match boolean, epoch long"
    ))
    crash_cols = [f.name for f in CRASH_REPORTS.fields]
    person_cols = [f.name for f in PERSON_REPORTS.fields]

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch{epoch}"
        if tag in status.committed_batches():
            return
        c_rows = batch.filter(F.col("_source") == "crash").select("c.*")
        p_rows = batch.filter(F.col("_source") == "person").select("p.*")
        if tag not in crashes.committed_batches():
            crashes.merge(c_rows.select(*crash_cols), batch_id=tag)
        if tag not in persons.committed_batches():
            persons.merge(p_rows.select(*person_cols), batch_id=tag)
        new = persons.batch(tag).select("unique_id", "collision_id")
        before = persons.before(tag).select("unique_id", F.col("collision_id").alias("_old"))
        touched = (
            crashes.batch(tag).select("collision_id")
            .unionByName(new.select("collision_id"))
            .unionByName(new.join(before, "unique_id").select(F.col("_old").alias("collision_id")))
            .filter(F.col("collision_id").isNotNull())
            .distinct()
        )
        fresh = reconcile(
            crashes.read().join(touched, "collision_id", "left_semi"),
            persons.read().join(touched, "collision_id", "left_semi"),
        ).select(*_RECON_COLUMNS)
        kept = status.read().join(touched, "collision_id", "left_anti")
        status.replace(kept.unionByName(fresh.withColumn("epoch", F.lit(epoch).cast("long"))), batch_id=tag)

    c = _stream(spark, crash_landing, CRASH_REPORTS).select(
        F.lit("crash").alias("_source"), F.struct(*crash_cols).alias("c"), F.lit(None).cast(PERSON_REPORTS).alias("p")
    )
    p = _stream(spark, person_landing, PERSON_REPORTS).select(
        F.lit("person").alias("_source"), F.lit(None).cast(CRASH_REPORTS).alias("c"), F.struct(*person_cols).alias("p")
    )
    q = c.unionByName(p).writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    return status


def stream_reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash present in both feeds: person rows against reported totals, after streaming both feeds."""
    from crashlens.sources.feeds import read_crash_reports, read_person_reports

    root = scratch_dir(spark, "stream_reconciliation_status")
    land_in_arrival_order(read_crash_reports(spark, data_dir), f"{root}/landing_crashes")
    land_in_arrival_order(read_person_reports(spark, data_dir), f"{root}/landing_persons")
    status = run_reconciliation(spark, f"{root}/landing_crashes", f"{root}/landing_persons", root)
    return status.read().select(*_RECON_COLUMNS)
