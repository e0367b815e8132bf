"""Streaming jobs: a stop and restart from the checkpoint gives the same final tables."""

import os
import tempfile

from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_crash_date
from crashlens.sources.feeds import current_crashes, read_crash_reports
from crashlens.streaming import feed
from helpers import rows_of


def _land_in_two_parts(spark, data_dir, root):
    landing = os.path.join(root, "all")
    n = feed.land_in_arrival_order(read_crash_reports(spark, data_dir), landing, slices=6)
    stream_in = os.path.join(root, "stream")
    os.makedirs(stream_in)
    slices = sorted(os.listdir(landing))
    assert len(slices) == n and n >= 2
    return landing, stream_in, slices


def test_crash_feed_restart_gives_current_versions(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, stream_in, slices = _land_in_two_parts(spark, sf0001, root)
    half = len(slices) // 2
    for s in slices[:half]:
        os.rename(os.path.join(landing, s), os.path.join(stream_in, s))
    table = feed.run_crash_feed(spark, stream_in, os.path.join(root, "table"), os.path.join(root, "ckpt"))
    partial = table.read().count()
    for s in slices[half:]:
        os.rename(os.path.join(landing, s), os.path.join(stream_in, s))
    table = feed.run_crash_feed(spark, stream_in, os.path.join(root, "table"), os.path.join(root, "ckpt"))
    assert partial <= table.read().count()
    assert rows_of(table.read()) == rows_of(current_crashes(spark, sf0001))


def test_daily_counts_restart_gives_counts_of_current_dates(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, stream_in, slices = _land_in_two_parts(spark, sf0001, root)
    half = len(slices) // 2
    for s in slices[:half]:
        os.rename(os.path.join(landing, s), os.path.join(stream_in, s))
    feed.run_daily_counts(spark, stream_in, os.path.join(root, "counts"), os.path.join(root, "ckpt"))
    for s in slices[half:]:
        os.rename(os.path.join(landing, s), os.path.join(stream_in, s))
    counts = feed.run_daily_counts(spark, stream_in, os.path.join(root, "counts"), os.path.join(root, "ckpt"))
    want = (
        current_crashes(spark, sf0001)
        .select(parse_crash_date("crash_date").alias("crash_date"))
        .filter(F.col("crash_date").isNotNull())
        .groupBy("crash_date")
        .count()
    )
    assert rows_of(counts.read().select("crash_date", "crashes")) == rows_of(want)


def test_many_waiting_files_take_few_micro_batches(spark, sf0001, tmp_path):
    crashes = read_crash_reports(spark, sf0001)
    crashes.repartition(30).write.parquet(str(tmp_path / "landing"))
    table = feed.run_crash_feed(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    # one more version is the empty table at the start
    assert len(table.committed_versions()) <= 12 + 1
    assert rows_of(table.read()) == rows_of(current_crashes(spark, sf0001))


def test_only_dates_with_new_counts_are_changed(spark, sf0001, tmp_path):
    crashes = read_crash_reports(spark, sf0001).limit(1)
    # made-up versions: crash 1 moves from the first to the second day, crash 2 stays
    made_up = [(1, "1/1/2020", "2020-01-01"), (2, "1/3/2020", "2020-01-01"), (1, "1/2/2020", "2020-02-01")]
    for i, rows in enumerate((made_up[:2], made_up[2:])):
        new = spark.createDataFrame(rows, "collision_id long, crash_date string, received_at string")
        new = new.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        new.join(crashes.drop(*new.columns)).write.parquet(str(tmp_path / "landing" / f"part={i}"))
        counts = feed.run_daily_counts(spark, str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    got = {r.crash_date.day: (r.crashes, r.epoch) for r in counts.read().collect()}
    assert got.keys() == {2, 3} and got[3][0] == got[2][0] == 1
    assert got[3][1] < got[2][1]
