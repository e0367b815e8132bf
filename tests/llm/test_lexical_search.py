import math
import random
import re
from collections import Counter

import numpy as np

from crashlens.llm import lexical_search
from crashlens.llm.lexical_search import Treap, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, own in asked.items():
        scores = []
        for doc, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in own & set(bag)}
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t, w in weight.items())
            scores += [(-score, doc is None, doc)] if score > 0 else []
        scores.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(scores[:k])]
    return sorted(out, key=str)


def run(spark, docs, items, k):
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' score", "1 item_id").repartition(3)
    queries = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "1 doc_id", "2 term")
    return sorted(map(tuple, rank_documents(documents, queries, k).collect()), key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    # small treaps and steps, so that ranges, bounds and ties between tasks all matter
    monkeypatch.setattr(lexical_search, "TREAP_CELLS", 300)
    monkeypatch.setattr(lexical_search, "TREAP_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "_OPENED", 3)
    rnd = random.Random(3)
    words = [f"w{int(i)}" for i in range(60)] + ["É", "é", "W1", "日本", "a\x00b"]
    docs = [(i, " ,".join(rnd.choices(words, [1 / (j + 1) for j in range(65)], k=rnd.randint(1, 60)))) for i in range(400)]
    docs += [(i, docs[5][1]) for i in range(400, 440)] + [(5, docs[5][1]), (None, docs[5][1]), (None, None), (441, ""), (442, "- -")]
    docs += [(443, "w1 " * 50_000 + "w2")]
    items = [(f"q{i}", " ".join(rnd.sample(words, rnd.randint(1, 12)))) for i in range(20)]
    items += [("none", None), ("unknown", "nowhere"), ("q1", "w3 w4"), ("q2", items[2][1]), (None, "w1 w5"), ("same", docs[5][1])]
    assert run(spark, docs, items, 7) == by_hand(docs, items, 7)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 40)
    assert run(spark, docs, items[:9], 7) == by_hand(docs, items[:9], 7)


def test_empty_tables(spark):
    assert run(spark, [], [("a", "b")], 5) == []
    assert run(spark, [(1, "b")], [], 5) == []
    assert run(spark, [(1, "b")], [("a", None)], 5) == []


def test_treap_finds_the_largest_sums():
    rnd = np.random.default_rng(1)
    grid = rnd.integers(1, 9, (13, 300)) * (rnd.random((13, 300)) < 0.2)
    treap = Treap(*np.nonzero(grid), grid[np.nonzero(grid)])
    for _ in range(20):
        rows, weights = rnd.choice(13, 4, replace=False), rnd.integers(0, 5, 4)
        sums = weights @ grid[rows]
        want = np.lexsort((np.arange(300), -sums))[:10]
        found, scores = treap.best(rows, weights, 10)
        assert found.tolist() == want[sums[want] > 0].tolist()
        assert scores.tolist() == sums[found].tolist()
