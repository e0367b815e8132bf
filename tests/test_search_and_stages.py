"""Search labels, stage tables that are built again, and restarts inside a streamed batch."""

from pyspark.sql import functions as F
from crashlens.session import apply_job_options
from crashlens.sources.feeds import latest_versions_of_feed
from crashlens.sources.keyed import KeyedTable
from crashlens.sources.published import published_table


def test_rebuilding_a_stage_keeps_earlier_readers(spark):
    first = published_table(spark, "rebuild_test", [], lambda: spark.range(3).toDF("x"), rebuild=True)
    second = published_table(spark, "rebuild_test", [], lambda: spark.range(5).toDF("x"), rebuild=True)
    assert (first.count(), second.count()) == (3, 5)
    assert published_table(spark, "rebuild_test", [], lambda: spark.range(9).toDF("x")).count() == 5


def test_table_before_a_batch_that_is_already_committed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", "version")
    rows = spark.createDataFrame([(1, 1, "old")], "id long, version long, crash string")
    table.reset(rows.schema)
    table.merge(rows, "epoch0")
    update = rows.select("id", F.lit(2).cast("long").alias("version"), F.lit("new").alias("crash"))
    assert table.before("epoch1").first().crash == "old"
    table.merge(update, "epoch1")
    assert table.before("epoch1").first().crash == "old" and table.read().first().crash == "new"


def test_merges_write_only_their_batch_until_the_table_is_written_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("crashlens.sources.keyed.MOST_CHANGES", 3)
    table = KeyedTable(spark, str(tmp_path / "t"), "id", "version")
    table.reset(spark.range(0).select("id", F.col("id").alias("version"), F.lit("").alias("note")).schema)
    for i in range(4):
        rows = spark.createDataFrame([(0, 5 - i % 2, f"batch {i}"), (i + 1, 1, "new")], "id long, version long, note string")
        table.merge(rows, f"b{i}")
        assert table.batch(f"b{i}").count() == 2
    assert {tuple(r) for r in table.read().collect()} == {(0, 5, "batch 0"), *((i, 1, "new") for i in range(1, 5))}
    assert {tuple(r) for r in table.before("b1").collect()} == {(0, 5, "batch 0"), (1, 1, "new")}


def test_rows_of_keys_that_occur_once_are_not_shuffled(spark):
    rows = [(i, 1, "only") for i in range(20)] + [(3, 2, "newer"), (3, 0, "older"), (None, 1, "no id"), (None, 2, "no id")]
    feed = spark.createDataFrame(rows, "id long, received_at long, note string").repartition(5)
    feed = feed.withColumn("part", F.spark_partition_id()).localCheckpoint()
    got = latest_versions_of_feed(feed, "id").withColumn("now", F.spark_partition_id()).collect()
    assert {(r.id, r.received_at, r.note) for r in got} == {(i, 1, "only") for i in range(20) if i != 3} | {(3, 2, "newer"), (None, 2, "no id")}
    assert len(got) == 21 and all(r.part == r.now for r in got if r.note == "only")


def test_wide_rows_are_joined_without_sorting(spark):
    apply_job_options(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.range(5000).join(spark.range(3000).withColumn("note", F.lit("x")), "id")
        assert len(joined.collect()) == 3000
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan.split("Initial Plan")[0]
