from crashlens.llm.preferences import END, START, format_preferences

SCHEMA = "pair_id long, side string, turn int, role string, text string"


def parts(spark, rows):
    """Rendered parts and trained bodies by pair."""
    out = {}
    for r in sorted(format_preferences(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.position, r.body)):
        own = out.setdefault(r.pair_id, {}).setdefault(r.part, ["", []])
        own[0] += r.header + r.body
        if r.trained:
            own[1].append(r.body)
    return out


def turn(role, text):
    return f"{START}{role}\n{text}{END}\n"


def test_prefix_and_masks(spark):
    # made-up chats
    same = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?")]
    rows = [(1, s, *t) for s in ("chosen", "rejected") for t in same]
    rows += [(1, "chosen", 3, "assistant", "Because."), (1, "rejected", 3, "assistant", "No."), (1, "rejected", 4, "user", "Oh")]
    got = parts(spark, rows)[1]
    assert got["prompt"] == [turn("user", "Hi") + turn("assistant", "Hello") + turn("user", "Why?"), []]
    assert got["chosen"] == [turn("assistant", "Because."), ["Because." + END + "\n"]]
    assert got["rejected"] == [turn("assistant", "No.") + turn("user", "Oh"), ["No." + END + "\n"]]


def test_odd_pairs(spark):
    rows = [(2, s, 0, "user", "x") for s in ("chosen", "rejected")]  # equal sides
    rows += [(3, "chosen", 0, "user", "x"), (4, "other", 0, "user", "x")]  # one side only
    rows += [(5, "chosen", 0, None, None), (5, "chosen", 1, "assistant", f"a{END}"), (5, "rejected", 0, None, None)]
    rows += [(None, s, None, "assistant", s) for s in ("chosen", "rejected")]
    got = parts(spark, rows)
    assert set(got) == {2, 5, None}
    assert "prompt" not in got[2] and got[2]["chosen"][0] == got[2]["rejected"][0] == turn("user", "x")
    assert got[5]["chosen"][0] == turn("", "") + turn("assistant", "a<| im_end|>")
    assert got[None]["rejected"][1] == ["rejected" + END + "\n"]
    assert parts(spark, []) == {}
