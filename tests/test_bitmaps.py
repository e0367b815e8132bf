"""Row selection through bitmaps, and rows counted by tag sets."""

import random
from crashlens.operators.bitmaps import selected_bitmaps, selected_rows


def test_selection_equals_plain_sets(spark):
    rnd = random.Random(6)
    rows = {n: {("a", str(rnd.randint(0, 5))), ("b", str(rnd.randint(0, 3))), ("b", str(rnd.randint(0, 3)))} for n in range(32_000, 34_000)}
    rows |= {1: {("a", "1"), ("b", "1")}, 2**40: {("a", "1"), ("b", "2")}, 65_536: {("a", "2")}}
    requests = {1: {"a": ["1"]}, 2: {"a": ["1", "2", "9"], "b": ["1", "2"]}, 3: {"b": ["7"]}, 4: {"a": ["1"], "b": [None]}}
    held = spark.createDataFrame([(n, f, v) for n, own in rows.items() for f, v in own], "_row long, filter string, value string")
    wanted = [(i, len(q), f, v) for i, q in requests.items() for f, values in q.items() for v in values]
    bitmaps = selected_bitmaps(held, spark.createDataFrame(wanted, "id int, n_filters int, filter string, value string"), "id")
    got = selected_rows(bitmaps, "id").collect()
    want = {(i, n) for i, q in requests.items() for n, own in rows.items() if all(any((f, v) in own for v in vs) for f, vs in q.items())}
    assert len(got) == len(want) and set(map(tuple, got)) == want
