"""Published stage tables in the shared folder.

Each pipeline stage (clean crashes, clean persons, integrated, serving) is
written once as Parquet under the shared checkpoint root and read back by the
stages and queries after it. Reading the written table cuts the lineage, so a
lost executor re-reads a file instead of recomputing the whole pipeline, and
downstream plans stay small.

A stage's folder is named by the job, its parameters, a fingerprint of the
input files (path, size, modification time) and a hash of this package's
source, so a changed feed or changed code gets a new folder, and an unchanged
one reuses the table already written. Every build goes to a folder of its own
and counts once Spark has marked it complete: a rebuild neither disturbs readers
of an earlier build nor loses it if it fails.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import stage_dir


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the names, sizes and modification times of every file under ``paths``."""
    entries = []
    for path in paths:
        p, fs = _hadoop_fs(spark, path)
        if not fs.exists(p):
            entries.append(f"{path}|missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of every Python source file of the package."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:16]


def _latest_build(spark: SparkSession, folder: str) -> str | None:
    """The newest build in ``folder`` that was written to its end."""
    found, fs = _hadoop_fs(spark, f"{folder}/build-*/_SUCCESS")
    done = fs.globStatus(found) or []
    newest = max(done, key=lambda s: (s.getModificationTime(), s.getPath().toString()), default=None)
    return newest.getPath().getParent().toString() if newest else None


def published_table(
    spark: SparkSession,
    job: str,
    inputs: list[str],
    build: Callable[[], DataFrame],
    params: tuple[str, ...] = (),
    partition_by: list[str] | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """The stage table of ``job`` over ``inputs``, built with ``build()`` unless already written."""
    folder = stage_dir(spark, job, *inputs, *params, input_fingerprint(spark, inputs), code_fingerprint())
    built = None if rebuild else _latest_build(spark, folder)
    if built is None:
        built = f"{folder}/build-{uuid.uuid4().hex[:12]}"
        writer = build().write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(built)
    return spark.read.parquet(built)
