import random
import re

from crashlens.llm.jaccard_join import similar_components


def brute_force(rows, k=5, threshold=75):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[s : s + k]) for s in range(max(len(w) - k + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows(seed):
    """Made-up texts: originals with lightly and heavily edited copies, chains, and a shared passage."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randrange(3000)}"
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randrange(6, 150))]
        texts.append(base)
        for _ in range(rnd.randrange(8)):
            copy = list(base)
            for _ in range(rnd.randrange(1, 5)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(copy)
    shared = [word() for _ in range(50)]
    texts += [shared + [word() for _ in range(rnd.randrange(2, 20))] for _ in range(40)]
    chain = [word() for _ in range(60)]
    for _ in range(8):
        chain = chain[4:] + [word() for _ in range(4)]
        texts.append(chain)
    texts += [["One", "two"], ["one", "TWO"], ["one"], ["x"] * 9, ["X"] * 30, [], []]
    rows = [" ".join(t) for t in texts] + [None]
    return list(zip(rnd.sample(range(9000), len(rows)), rows, strict=True))


def test_equals_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(df, log2_width=14).collect()}
        assert got == brute_force(rows)


def test_saturated_sketch_loses_nothing(spark):
    rows = made_up_rows(3)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(df, log2_width=8).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(5, "a b", 1), (5, "a b", 2), (None, "c", 3), (7, None, 4)], "doc_id long, text string, size int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_components(df).collect())
    assert got == [(0, 1, None), (5, 1, 5), (5, 1, 5), (7, 0, 7)]
    assert similar_components(df.limit(0)).count() == 0
