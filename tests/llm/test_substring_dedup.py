import random
import re

from crashlens.llm.substring_dedup import remove_repeated_passages


def removed_by_brute_force(rows, window):
    """The rule itself, on whole word lists."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(words, key=lambda x: (x is not None, x)):
        w, gone = words[i], set()
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            if key in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def made_up_rows(seed=1):
    """Made-up texts with copied documents, shared passages and periodic runs."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("ab cd é ef Ünit gh. ij kl mn op qr st uv wx".split()) + str(rnd.randrange(60))
    texts = [[word() for _ in range(rnd.randrange(0, 90))] for _ in range(60)]
    shared = [word() for _ in range(25)]
    for t in texts[::3]:
        at = rnd.randrange(len(t) + 1)
        t[at:at] = shared
    texts += [list(t) for t in texts[:10]] + [["x"] * 70, ["x"] * 25, ["p", "q"] * 30, ["x"] * 19]
    texts.append([word() for _ in range(6000)] + texts[3] + texts[3])
    out = [rnd.choice([" ", "\n", " \t "]).join(t) for t in texts] + [None, "", "   "]
    ids = rnd.sample(range(10_000), len(out))
    return list(zip(ids, out, strict=True))


def check(spark, rows, window, partitions, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = remove_repeated_passages(df, window=window, log2_width=12, **options).collect()
    want = removed_by_brute_force(rows, window)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_removed, r.kept_text) == want[r.doc_id], r.doc_id


def test_equals_brute_force(spark):
    check(spark, made_up_rows(), 20, 5)
    check(spark, made_up_rows(2), 20, 1)


def test_short_windows(spark):
    check(spark, made_up_rows(3), 4, 3, anchor=2)


def test_null_id_repeated_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 5), (1, text, 6), (1, text, 7), (2, "short", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(-1, 30, 0), (1, 30, 30), (1, 30, 30), (2, 1, 0)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
