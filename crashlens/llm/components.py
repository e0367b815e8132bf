"""Connected components of large edge tables, and tables kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import scratch_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint root and read back.

    Later steps read the files instead of recomputing the plan, also after an
    executor is lost.
    """
    folder = scratch_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it.

    ``larger`` moves the neighbours above the node, otherwise those below it.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` holds pairs of long columns ``a`` and ``b``; nulls and loops are
    ignored. Returns ``node`` and ``root`` for all nodes but the roots. Each pass
    keeps at most as many edges as before, and the number of passes grows with
    the logarithm of the longest path.
    """
    state = stored(edges.select("a", "b").filter("a <> b").distinct(), job)
    before = None
    while True:
        state = stored(_stars(_stars(state, larger=True), larger=False), job)
        seen = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or seen[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
