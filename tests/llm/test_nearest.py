import math
import random

from pyspark.sql import functions as F

from crashlens.llm import nearest
from crashlens.llm.nearest import top_inner_products


def as_long(x, least=-(2**63)):
    return min(max(x, least), 2**63 - 1)


def brute_force(rows, k, asks):
    good = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            good[i] = [as_long(math.floor(256 * x)) for x in v]
    out = set()
    for q in filter(asks, good):
        scores = [(-as_long(sum(a * b for a, b in zip(good[q], v, strict=True)), 1 - 2**63), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def run(spark, rows, k=5):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = top_inner_products(df, F.col("vec_id") % 7 == 0, k).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 200)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(nearest, "_LEAF", 16)
    rnd = random.Random(1)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(8)]) for i in range(500)]
    rows += [(i, rows[i % 3][1]) for i in range(500, 700)]
    rows += [(700, None), (None, [1.0] * 8), (707, [None] * 8), (714, [math.nan] * 8), (721, [math.inf] * 8), (728, [])]
    rows += [(735, [1.0, 2.0]), (736, [3.0, 1.0]), (742, [5e4] * 8), (743, [-9e4] * 8)]
    assert run(spark, rows) == brute_force(rows, 5, lambda i: i % 7 == 0)


def test_large_components_take_part(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 40)
    monkeypatch.setattr(nearest, "_LEAF", 4)
    rnd = random.Random(2)
    rows = [(i, [rnd.gauss(0, 1) * 10 ** rnd.choice([0, 0, 3, 6, 7, 8, 12]) for _ in range(4)]) for i in range(120)]
    rows += [(126, [3e5] * 4), (127, [1e300] * 4), (133, [-1e300] * 4), (134, [1e16, -1e16, 0.0, 2.0]), (140, [0.0, 0.0, 0.0, 1.0])]
    assert run(spark, rows) == brute_force(rows, 5, lambda i: i % 7 == 0)
    few = [(0, [1e300]), (1, [-1e300]), (2, [-1.0])]
    assert run(spark, few) == brute_force(few, 5, lambda i: i % 7 == 0)


def test_few_rows(spark):
    assert run(spark, [(0, [1.0]), (1, [2.0]), (1, [2.0])]) == {(0, 1, 1, 256 * 512)}
    assert run(spark, []) == set()
