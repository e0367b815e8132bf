from corpus_pipeline import keep_one_of_near_copies


def test_one_row_of_each_group_of_copies(spark):
    story = [f"w{k}" for k in range(60)]
    near = " ".join([*story[:-1], "other"])
    story = " ".join(story)
    rows = [
        (3, story, "a"),
        (3, story, "b"),
        (5, near, "c"),
        (5, "a clean text that shares its id with a near copy", "d"),
        (None, near, "e"),
        (None, "a text without an id that is there twice", "f"),
        (None, "a text without an id that is there twice", "g"),
        (None, "a single text without an id", "h"),
        (8, None, "i"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = keep_one_of_near_copies(spark, df, "")
    assert kept.columns == df.columns
    got = sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))
    assert got == sorted([(3, story), (5, rows[3][1]), (0, rows[5][1]), (0, rows[7][1]), (8, "")])
