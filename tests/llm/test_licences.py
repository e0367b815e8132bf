from crashlens.llm.licences import SENTENCES, scan_licences


def test_rules_and_order(spark):
    mit = [SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-as-is", "mit-liability")]
    bsd = [SENTENCES[k] for k in ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse")]
    wrapped = "# Copyright (c) 2020 Somebody\n# " + " ".join(mit)
    lines = " ".join(mit).split(" ")
    folded = "\n".join(" ".join(lines[i : i + 9]) for i in range(0, len(lines), 9))
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose.", ["MIT"], 0),
        (2, wrapped, ["MIT"], 0),
        (3, folded, ["MIT"], 0),
        (4, f"{bsd[0]}\n1. {bsd[1]}\n2. {bsd[2]}\n3. {bsd[3]}", ["BSD-3-Clause"], 0),
        (5, f"{bsd[0]}\n * {bsd[1]}\n * {bsd[2]}\n", ["BSD-2-Clause"], 0),
        (6, f"{mit[0]} {mit[2]}", [], 2),
        (7, f"{mit[1]} {mit[0]} {mit[2]} {mit[3]}", [], 4),
        (8, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"], 0),
        (9, "A licence is not granted. The MIT License is short.", [], 0),
        (10, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"], 0),
        (11, None, [], 0),
        (11, "", [], 0),
    ]
    df = spark.createDataFrame([r[:2] + (0,) for r in rows], "doc_id long, text string, licences int")
    got = scan_licences(df).collect()
    for r, (doc, _, licences, left) in zip(got, rows, strict=True):
        assert (r.doc_id, r.licences, len(r.unruled_sentences)) == (doc, licences, left), doc
    assert scan_licences(df.limit(0)).count() == 0


def test_endorsement_with_a_filled_in_name(spark):
    bsd = [SENTENCES[k] for k in ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse")]
    names = ["Google Inc.", "the University of California, Berkeley", "Foo v. Bar: Sons; Ltd.\n#  and Co.", "<organization>", "copyright holder"]
    texts = [" ".join(bsd).replace("the copyright holder", name) for name in names]
    texts.append(texts[0].replace("name of Google Inc. nor", "name of\n * Google Inc.\n * nor"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licences(df).collect():
        assert (r.licences, r.unruled_sentences) == (["BSD-3-Clause"], []), r.text
