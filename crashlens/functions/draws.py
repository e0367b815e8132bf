"""Seeded, layout-independent pseudo-random numbers.

A row's draw depends only on the seed, a stream name (usually the column being
filled) and the row's key, never on partitioning or task order, so a rerun on
any cluster layout gives the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, stream: str, key: Column | str) -> Column:
    """A 64-bit hash of (seed, stream, key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), k)


def draw_position(seed: int, stream: str, key: Column | str, total: Column) -> Column:
    """A uniform integer in ``[0, total)`` for each row."""
    return F.pmod(seeded_hash(seed, stream, key), total)
