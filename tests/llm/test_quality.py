import random

from crashlens.llm.quality import fit_quality_model, score_quality


def made_up(n, seed):
    """Made-up prose (label 1) and three kinds of junk (label 0)."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("aeioubcdlmnrst") for _ in range(rnd.randrange(2, 9)))
    rows = []
    for i in range(n):
        words, kind = [word() for _ in range(rnd.randrange(5, 120))], i % 6
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = words[:1] * len(words)
        elif kind == 2:
            words = [w + rnd.choice(["###", "$$$"]) for w in words]
        rows.append((i, " ".join(words), int(kind > 2)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1200, 1)
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = df.select("doc_id", "quality")
    model = fit_quality_model(df.drop("quality"), labels.filter("doc_id % 10 < 7"))
    got = score_quality(df.filter("doc_id % 10 >= 7"), model).collect()
    right = [(r.quality_score >= 0.7) == (r.quality == 1) for r in got]
    assert sum(right) >= 0.97 * len(right)


def test_spam_in_ordinary_spelling(spark):
    """Made-up prose and spam of equal word lengths, punctuation and repeats differ by their words alone."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("aeioubcdlmnrst") for _ in range(6))
    shared, prose, spam = ([word() for _ in range(n)] for n in (100, 200, 200))
    rows = []
    for i in range(1000):
        own = spam if i % 2 else prose
        rows.append((i, " ".join(rnd.choice(own if rnd.random() < 0.5 else shared) for _ in range(60)) + ".", 1 - i % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(df.drop("quality"), df.select("doc_id", "quality").filter("doc_id % 10 < 7"))
    got = score_quality(df.filter("doc_id % 10 >= 7"), model).collect()
    assert sum((r.quality_score >= 0.5) == (r.quality == 1) for r in got) >= 0.95 * len(got)


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", None), (None, "x y", 0), (3, "Same text.", 1), (3, "Same text.", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(df.drop("quality"), df.select("doc_id", "quality"))
    got = score_quality(df.withColumnRenamed("quality", "quality_score"), model).collect()
    assert len(got) == 5 and all(0 <= r.quality_score <= 1 for r in got)
    assert len({r.quality_score for r in got if r.doc_id == 3}) == 1
    none = fit_quality_model(df.limit(0), df.select("doc_id", "quality").limit(0))
    assert {r.quality_score for r in score_quality(df, none).collect()} == {0.5}
    assert score_quality(df.limit(0), model).count() == 0
