import random
import re
import string

import pyarrow as pa

from crashlens.llm import words
from crashlens.llm.compression_rules import judge_compression, measure_texts

WORDS = [w for w in re.findall(r"\w+", judge_compression.__doc__ + measure_texts.__doc__ + words.__doc__)]


def prose(n, seed=0):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(string.ascii_lowercase, (20, 1, 3, 4, 22) + (5,) * 21, k=rnd.randint(2, 9))) for _ in range(n))


def by_hand(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(found) < 50 or 100 * len(hit) > 50 * len(found)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(hit), failed


def test_counts_equal_plain_python(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n\t ", "a a a a", "x\n \n \nx\nx ", "é ü\x0b\u00a0b # |\r\n# |\r\n", "\x00 \x00 \x00 \x00", "b b\nb b\n" * 40]
    texts += ["".join(rnd.choices(["a", "b", "é", " ", "\n", "\t", "#", "日"], k=rnd.randint(0, 400))) for _ in range(60)]
    rows = [(i, t, "taken") for i, t in enumerate(texts)] + [(None, "a a a a", "taken")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = judge_compression(df).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row[n] for n in names) == by_hand(row.text), row.text
        assert not (row.kept and row.base_failed)
    assert judge_compression(df.limit(0)).collect() == []


def test_repetitive_and_random_texts_go(spark):
    rnd = random.Random(2)
    noise = " ".join("".join(rnd.choices(string.printable[:94], k=30)) for _ in range(300))
    cycle = " ".join(prose(60, s) for s in range(3))
    texts = {
        "good": prose(800),
        "short": prose(60),
        "noise": noise,
        "numbered": "\n".join(f"{i} buy cheap watches here" for i in range(900)),
        "half": prose(900) + noise,
        "long": prose(60000) + "\n" + cycle,
    }
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    assert {r.name for r in judge_compression(df).filter("kept").collect()} == {"good", "short", "long"}


def test_words_across_pieces(monkeypatch):
    # pieces of 7 bytes cut most words; codes must not depend on that
    texts = pa.array(["alpha beta", "", "gammagammagammagammagamma x", None, "xalpha", "alpha", "beta alpha", " "])
    table = words.byte_table(words.WHITESPACE)
    whole = words.split_words(texts, table)
    monkeypatch.setattr(words, "CHUNK_BYTES", 7)
    pieces = words.split_words(texts, table)
    for a, b in zip(whole, pieces, strict=True):
        assert a.tolist() == b.tolist()
    assert whole.counts().tolist() == [2, 0, 2, 0, 1, 1, 2, 0]
