"""Session helpers: shared output folders and sensible local defaults."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    app_name: str = "crashlens", cores: str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC clock)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The setting is read from the session. Only when it is unset on a local
    master (tests, laptops) does this pick a fresh folder of its own; on a
    cluster an unset checkpoint folder is an error, because a machine-local
    folder would not survive a lost executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="crashlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stage_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder that holds all builds of ``job`` over ``inputs`` under the shared root."""
    digest = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/crashlens/{job}/{digest}"


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new output folder for one run of ``job`` over ``inputs``.

    A rerun writes elsewhere, so tables read from an earlier run stay whole.
    """
    return f"{stage_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (streaming landings, checkpoints)."""
    return f"{checkpoint_root(spark)}/crashlens/{job}/run-{uuid.uuid4().hex[:12]}"


# Session options the jobs rely on. Spark 4.1 can report a union of two
# hash-partitioned inputs as hash-partitioned although it has twice the
# partitions, and a later join then fails with "Can't zip RDDs with unequal
# numbers of partitions"; the hot-key joins union such inputs, so that
# reporting is turned off. Feed rows are wide, and sorting them spills several
# times their size: joins hash the smaller side where each of its partitions is
# small, and tables partitioned by year are written without sorting by year.
JOB_OPTIONS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}


def apply_job_options(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (idempotent)."""
    for key, value in JOB_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total bytes under ``paths`` (any Hadoop file system)."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return int(total)


def sizing_options(total_input_bytes: int, cores: int, partition_bytes: int = 128 << 20, expansion: float = 4.0) -> dict:
    """Session options that keep shuffle partitions near ``partition_bytes`` for an input of this size.

    Compressed Parquet grows several times when decoded and shuffled
    (``expansion``), so the initial shuffle partition count is sized from
    the expanded bytes and never below twice the cores; adaptive execution
    then coalesces small partitions and splits skewed ones at run time.
    Broadcasts that Spark picks by itself stay under 64 MB.
    """
    partitions = max(2 * cores, int(total_input_bytes * expansion // partition_bytes) + 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def apply_sizing(spark: SparkSession, data_dir: str) -> dict:
    """Size the session's shuffle for the feeds in ``data_dir`` and return the options set."""
    feeds = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in ("crash_reports", "person_reports")]
    options = sizing_options(input_bytes(spark, feeds), spark.sparkContext.defaultParallelism)
    for k, v in options.items():
        spark.conf.set(k, v)
    return options
