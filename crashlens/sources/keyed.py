"""A keyed table in the shared folder that keeps the latest version of each key.

Each merge writes only the rows of its batch, as a new version next to the old
ones, and then records it in a small commit log (one marker file per version). A
reader takes the newest row of every key over the committed versions, so a merge
stopped half-way changes nothing, and merging the same batch again is harmless: a
stored row gives way only to a strictly newer one. After ``MOST_CHANGES`` merges
the table is written whole, so reading never meets more versions than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.sources.feeds import latest_versions

#: Merges after which the table is written whole.
MOST_CHANGES = 24


class KeyedTable:
    @staticmethod
    def new_run_id() -> str:
        import uuid

        return uuid.uuid4().hex[:12]

    def __init__(self, spark: SparkSession, root: str, key: str, version_col: str):
        self.spark, self.root, self.key, self.version_col = spark, root.rstrip("/"), key, version_col

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _commits(self, folder: str = "_commits") -> dict[str, int]:
        """Version of each committed batch."""
        p, fs = self._fs(f"{self.root}/{folder}")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return {batch: int(version) for version, batch in (name.split("-", 1) for name in names)}

    def committed_versions(self) -> list[int]:
        return sorted(self._commits().values())

    def committed_batches(self) -> set[str]:
        return set(self._commits())

    def reset(self, schema: StructType) -> None:
        """Start an empty table (version 0) when the table does not exist yet."""
        if not self.committed_versions():
            nothing = self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
            self._write(nothing, 0, "empty", whole=True)

    def _write(self, rows: DataFrame, version: int, batch_id: str, whole: bool) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        for folder in ["_whole", "_commits"] if whole else ["_commits"]:
            p, fs = self._fs(f"{self.root}/{folder}/{version}-{batch_id}")
            fs.create(p, True).close()

    def _last_whole(self, versions: list[int]) -> int:
        return max(v for batch, v in self._commits("_whole").items() if v in versions and self._commits().get(batch) == v)

    def read(self, versions: list[int] | None = None) -> DataFrame:
        """The newest row of every key; of equally new ones, the one stored first."""
        versions = self.committed_versions() if versions is None else versions
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.root}")
        start = self._last_whole(versions)
        if start == versions[-1]:
            return self.spark.read.parquet(f"{self.root}/v={start}")
        rows = self.spark.read.option("basePath", self.root).parquet(*[f"{self.root}/v={v}" for v in versions if v >= start])
        w = Window.partitionBy(self.key).orderBy(F.col(self.version_col).desc(), "v")
        return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "v")

    def before(self, batch_id: str) -> DataFrame:
        """The table as it was before ``batch_id``, whether or not that is committed by now."""
        own = self._commits().get(batch_id)
        return self.read([v for v in self.committed_versions() if own is None or v < own])

    def batch(self, batch_id: str) -> DataFrame:
        """The rows that ``batch_id`` wrote."""
        return self.spark.read.parquet(f"{self.root}/v={self._commits()[batch_id]}")

    def replace(self, table: DataFrame, batch_id: str) -> None:
        """Commit ``table`` as the next version as it is."""
        self._write(table, self.committed_versions()[-1] + 1, batch_id, whole=True)

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Upsert ``batch``: per key the row with the greatest version column counts (stored row on ties)."""
        version = self.committed_versions()[-1] + 1
        columns = self.read().columns
        self._write(latest_versions(batch.select(*columns), self.key, self.version_col), version, batch_id, whole=False)
        if version - self._last_whole(self.committed_versions()) >= MOST_CHANGES:
            self.replace(self.read(), f"whole-{version}")
