import random
import zlib

from crashlens.llm.sharding import read_slot_map, rebalanced, shard_by_bytes


def test_places_and_balance(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(i, "é" * rnd.randrange(2000)) for i in range(800)] + [(None, "x"), (900, None), (901, ""), (5, "copy"), (5, "copy")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = shard_by_bytes(df, str(tmp_path / "map"), shards=6, virtual_slots=256).collect()
    assert len(got) == len(rows)
    expected = sorted((i or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == expected
    loads = [0] * 6
    for shard in range(6):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        loads[shard] = sum(r.size for r in own)
    assert max(loads) - min(loads) < 0.02 * max(loads)


def test_second_run_keeps_most_documents(spark, tmp_path):
    path = str(tmp_path / "map")
    rows = [(i, "a" * (i % 700)) for i in range(900)]
    before = {r.doc_id: r.shard for r in shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), path, 5, 128).collect()}
    old = {r.virtual_slot: r.shard for r in read_slot_map(spark, path).collect()}
    rows += [(i, "b" * 300) for i in range(900, 950)]
    again = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), path, 5, 128).collect()
    assert sum(before[r.doc_id] != r.shard for r in again if r.doc_id < 900) < 200
    assert {r.map_version for r in again} == {3}
    assert {r.virtual_slot: r.shard for r in read_slot_map(spark, path, 2).collect()} == old


def test_empty_table_and_rebalancing(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shard_by_bytes(empty, str(tmp_path / "map"), 3, 16).count() == 0
    assert rebalanced([0, 0, 0, 1], [5, 5, 10, 0], 2) in ({2: 1}, {0: 1, 1: 1})
