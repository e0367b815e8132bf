"""Assignment of documents to shards of near equal bytes through virtual slots.

Documents are hashed into a fixed number of virtual slots, many times the number
of shards. Only a table of slots decides which shard a slot belongs to. When the
shards drift apart, the table is edited: whole slots move from the fullest to the
emptiest shard, and all other documents stay where they are. Every edit is kept
as a version of the table that lists only the slots it moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MAP_DDL = "version int, virtual_slot int, shard int"


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard`` as of ``version`` (the latest if None)."""
    edits = spark.read.schema(_MAP_DDL).parquet(path)
    if version is not None:
        edits = edits.filter(F.col("version") <= version)
    latest = F.max(F.struct("version", "shard"))
    return edits.groupBy("virtual_slot").agg(latest["shard"].alias("shard"))


def rebalanced(shard_of: list[int], slot_bytes: list[int], shards: int) -> dict[int, int]:
    """Slots to move, with their new shards, so that the shards' bytes become near equal.

    The fullest shard gives the emptiest the slot that best halves their
    difference, until no slot of it is small enough to help.
    """
    own: list[list[int]] = [[] for _ in range(shards)]
    load = [0] * shards
    moved = {}
    for slot, shard in enumerate(shard_of):
        load[shard] += slot_bytes[slot]
        if slot_bytes[slot]:
            own[shard].append(slot)
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        fits = [s for s in own[full] if slot_bytes[s] < gap]
        if not fits:
            return moved
        slot = min(fits, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        own[full].remove(slot)
        own[empty].append(slot)
        load[full] -= slot_bytes[slot]
        load[empty] += slot_bytes[slot]
        moved[slot] = empty


def shard_by_bytes(
    docs: DataFrame, map_path: str, shards: int = 24, virtual_slots: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's shard and its place there, with shards of near equal size.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``shard`` (0 to ``shards - 1``), ``slot`` (the document's
    place in its shard, without gaps from 0), ``virtual_slot`` and
    ``map_version``. The slot table at ``map_path`` is created as version 1 with
    the slots dealt in turn, if nothing is there, and gets one more version if
    the documents' bytes call for moves.

    Null texts have no bytes and the checksum of an empty text. Null ids are
    placed by their text. Repeated rows are separate rows with places of their
    own. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(virtual_slots)).cast("int"))
    # one row per virtual slot, so at most ``virtual_slots`` of them
    totals = {r[0]: r for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    slot_bytes = [totals[s][1] if s in totals else 0 for s in range(virtual_slots)]

    shard_of, version = _current_map(spark, map_path, shards, virtual_slots)
    moved = rebalanced(shard_of, slot_bytes, shards)
    if moved:
        version += 1
        _save(spark, map_path, version, moved)
        for slot, shard in moved.items():
            shard_of[slot] = shard

    begins, before = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        before.append((slot, shard, begins[shard]))
        begins[shard] += totals[slot][2] if slot in totals else 0
    places = spark.createDataFrame(before, "virtual_slot int, shard int, begin long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(places), "virtual_slot")
        .select(
            id_col,
            "size",
            "text_crc32",
            "shard",
            (F.col("begin") + F.col("place") - 1).alias("slot"),
            "virtual_slot",
            F.lit(version).alias("map_version"),
        )
    )


def _save(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    edits = [(version, slot, shard) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(edits, _MAP_DDL).coalesce(1).write.mode("append").parquet(path)


def _current_map(spark: SparkSession, path: str, shards: int, virtual_slots: int) -> tuple[list[int], int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        shard_of = [slot % shards for slot in range(virtual_slots)]
        _save(spark, path, 1, dict(enumerate(shard_of)))
        return shard_of, 1
    known = {r.virtual_slot: r.shard for r in read_slot_map(spark, path).collect()}
    version = spark.read.schema(_MAP_DDL).parquet(path).agg(F.max("version")).first()[0]
    if len(known) != virtual_slots or max(known.values()) >= shards:
        raise ValueError(f"the slot table at {path} was made for other numbers of slots or shards")
    return [known[slot] for slot in range(virtual_slots)], version
