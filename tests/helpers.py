"""Shared helpers for the tests: canonical row comparison and made-up feed folders."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def canon(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, places) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return canon(value.item(), places)
    return value


def rows_of(df: DataFrame, places: int = 6) -> list[tuple]:
    return sorted((tuple(canon(v, places) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str, places: int = 6) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(canon(v, places) for v in r) for r in out), key=repr)


def feed_dir(spark: SparkSession, crashes: list[dict] | None = None, persons: list[dict] | None = None) -> str:
    """A folder with made-up crash and person feeds (missing fields null), for hand-worked cases."""
    from crashlens import schemas

    folder = tempfile.mkdtemp(prefix="crashlens-feed-")
    stamp = dt.datetime(2024, 1, 1, 12, 0)
    for name, schema, rows in (
        ("crash_reports", schemas.CRASH_REPORTS, crashes or []),
        ("person_reports", schemas.PERSON_REPORTS, persons or []),
    ):
        full = []
        for r in rows:
            row = {f.name: None for f in schema.fields}
            row.update({"crash_date": "1/1/2024", "crash_time": "10:00", "received_at": stamp})
            row.update(r)
            full.append(tuple(row[f.name] for f in schema.fields))
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
