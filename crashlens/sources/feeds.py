"""Reading the raw feeds and selecting the current version of each record.

The feeds hold one row per received version of a record: exact re-sends and
later corrections share the key. The current version of a key is its row with
the greatest ``received_at``; rows equal in key and ``received_at`` are copies,
so any one of them stands for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.session import apply_job_options, scratch_dir

#: Keys with several versions, up to which they are broadcast to the rows of a feed.
BROADCAST_REPEATED_KEYS = 4_000_000


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw crash feed, read with its declared schema."""
    apply_job_options(spark)
    return spark.read.schema(schemas.CRASH_REPORTS).parquet(table_path(data_dir, "crash_reports"))


def read_person_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw person feed, read with its declared schema."""
    apply_job_options(spark)
    return spark.read.schema(schemas.PERSON_REPORTS).parquet(table_path(data_dir, "person_reports"))


def read_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_options(spark)
    return spark.read.schema(schemas.SEARCH_PHRASES).parquet(table_path(data_dir, "search_phrases"))


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_options(spark)
    return spark.read.schema(schemas.REPORT_REQUESTS).parquet(table_path(data_dir, "report_requests"))


def read_area_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents of each zip code area and year."""
    apply_job_options(spark)
    return spark.read.schema(schemas.AREA_POPULATION).parquet(table_path(data_dir, "area_population"))


def latest_versions(df: DataFrame, key: str, order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    A ``row_number() = 1`` window lets Spark insert a group limit before the
    shuffle, so only each task's newest version of a key is exchanged; keys
    have a handful of versions, so no partition of the window is large.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def latest_versions_of_feed(df: DataFrame, key: str, order: str = "received_at") -> DataFrame:
    """:func:`latest_versions` for a whole feed, most of whose keys occur once.

    A first pass over the keys finds those with several versions. Only their rows
    are ranked; all others pass without being sorted or shuffled. With more than
    ``BROADCAST_REPEATED_KEYS`` such keys every row is ranked.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, "repeated_keys")
    df.groupBy(key).count().filter("count > 1").dropna().select(key, F.lit(True).alias("_repeated")).write.parquet(path)
    repeated = spark.read.parquet(path)
    if repeated.count() > BROADCAST_REPEATED_KEYS:
        return latest_versions(df, key, order)
    single = df.filter(F.col(key).isNotNull()).join(F.broadcast(repeated), key, "left_anti")
    marked = df.join(F.broadcast(repeated), key, "left").filter(F.col("_repeated") | F.col(key).isNull())
    return single.unionByName(latest_versions(marked.drop("_repeated"), key, order))


def _published_current(spark: SparkSession, data_dir: str, table: str, key: str, read, schema) -> DataFrame:
    from crashlens.sources.published import published_table

    stored = published_table(
        spark, f"current_{table}", [table_path(data_dir, table)], lambda: latest_versions_of_feed(read(spark, data_dir), key)
    )
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def current_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every crash, all feed columns as received.

    Published once per feed version in the shared folder, so the many jobs
    that start from current crashes share one deduplication.
    """
    return _published_current(spark, data_dir, "crash_reports", "collision_id", read_crash_reports, schemas.CRASH_REPORTS)


def current_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every person record, all feed columns as received (published like crashes)."""
    return _published_current(spark, data_dir, "person_reports", "unique_id", read_person_reports, schemas.PERSON_REPORTS)
