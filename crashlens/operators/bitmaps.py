"""Selections over numbered rows as bitmaps, one for every ``BITMAP_ROWS`` rows.

A row holds values of named filters, and a request allows some values of each of
its filters. Each allowed value gets bitmaps of the rows that hold it; OR within a
filter and AND between filters give the rows a request selects. Rows and requests
meet through equal values only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one of Spark's bitmaps covers.
BITMAP_ROWS = 32768


def selected_bitmaps(held: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``(key, bucket, bits)``: the rows that pass all filters of each request.

    ``held`` has ``_row`` (numbers from 1), ``filter`` and ``value``; ``wanted`` has
    ``key``, ``n_filters`` (of the request), ``filter`` and ``value``.
    """
    asked = held.join(wanted.select("filter", "value").distinct(), ["filter", "value"], "left_semi")
    of_value = asked.groupBy("filter", "value", F.bitmap_bucket_number("_row").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_row")).alias("bits")
    )
    of_filter = wanted.join(of_value, ["filter", "value"]).groupBy(key, "n_filters", "filter", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    passed = of_filter.groupBy(key, "n_filters", "bucket").agg(F.count(F.lit(1)).alias("n"), F.bitmap_and_agg("bits").alias("bits"))
    return passed.filter("n = n_filters and bitmap_count(bits) > 0").select(key, "bucket", "bits")


def selected_rows(bitmaps: DataFrame, key: str) -> DataFrame:
    """``(key, _row)`` for every row in the bitmaps of :func:`selected_bitmaps`."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            for i, (bucket, bits) in enumerate(zip(batch.column("bucket").to_pylist(), batch.column("bits"), strict=True)):
                places = np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), bitorder="little"))
                rows = places + ((bucket - 1) * BITMAP_ROWS + 1)
                yield pa.record_batch([keys.take(pa.array(np.full(len(rows), i))), pa.array(rows)], [key, "_row"])

    return bitmaps.mapInArrow(unpack, f"{key} {bitmaps.schema[key].dataType.simpleString()}, _row long")
