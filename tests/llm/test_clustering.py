import hashlib
import math
import random

import numpy as np

from crashlens.llm.clustering import VantageTree, cluster_vectors, whole


def by_hand(rows, k, rounds, size, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(own[i]) for x in zip(*own[i], strict=True)] if i in own else c for i, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    every = sum(d for _, _, d in found)
    def long(x):
        return x if x < 2**63 else None

    return sorted([(i, c, long(d), long(sum(e for _, b, e in found if b == c)), long(every), shas[c]) for i, c, d in found], key=str)


def run(spark, rows, k, rounds, size):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' cluster", "'y' parts").repartition(3)
    return sorted(map(tuple, cluster_vectors(df, k, rounds, size).collect()), key=str)


def test_equals_plain_python(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(i % 5, 0.5) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 500)] + [rows[7], (None, rows[8][1])]
    rows += [(500, None), (501, [1.0] * 5), (502, [None] * 6), (503, [math.nan] * 6), (504, [math.inf] * 6), (505, [])]
    assert run(spark, rows, 16, 3, 6) == by_hand(rows, 16, 3, 6)


def test_large_components_stay_exact(spark):
    rows = [(i, [(-1) ** i * 3e6 + i / 64, i / 7]) for i in range(30)] + [(30, [1e15, 0.0]), (31, [2e15, 0.0])]
    assert run(spark, rows, 5, 2, 2) == by_hand(rows, 5, 2, 2)


def test_few_rows(spark):
    assert run(spark, [], 16, 3, 2) == []
    assert run(spark, [(1, [0.5, -0.5])] * 3, 2, 3, 2) == by_hand([(1, [0.5, -0.5])] * 3, 2, 3, 2)


def test_tree_gives_ties_to_the_smaller_number():
    rnd = np.random.default_rng(2)
    centroids = rnd.integers(0, 3, (90, 3))
    vectors = rnd.integers(0, 3, (500, 3))
    number, squares = VantageTree(centroids.tolist()).nearest(whole(vectors))
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert number.tolist() == apart.argmin(1).tolist()
    assert squares.tolist() == apart.min(1).tolist()
