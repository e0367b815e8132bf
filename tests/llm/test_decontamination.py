import random
import re

from crashlens.llm import decontamination
from crashlens.llm.decontamination import mark_benchmark_words


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        own = words(t)
        n = min(window, len(own))
        for s in range(len(own) - n + 1) if n else ():
            for k in range(len(w) - n + 1):
                if w[k : k + n] == own[s : s + n]:
                    hit.update(range(k, k + n))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def made_up(seed):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["ab", "Cd", "é", "x9", "straße", "the", "of"]) + rnd.choice(["", "1", "z", "q"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([30, 13, 14, 12, 5, 2, 40, 20])]
    items += [(90, None), (91, "..."), (3, "another text under an id that is taken")]
    docs = [(0, None), (1, ""), (2, "-- !"), (3, items[5][1])]
    for i in range(4, 70):
        own = [word() for _ in range(rnd.randrange(200))]
        if i % 3:
            source = words(rnd.choice(items[:8])[1])
            a = rnd.randrange(len(source))
            at = rnd.randrange(len(own) + 1)
            own[at:at] = source[a : a + rnd.randrange(40)]
        docs.append((i, rnd.choice([" ", "-", ", "]).join(own)))
    return docs, items


def test_equals_brute_force(spark, monkeypatch):
    for seed, block in ((1, 10**6), (2, 60)):
        monkeypatch.setattr(decontamination, "PASS_WORDS", block)
        docs, items = made_up(seed)
        got = mark_benchmark_words(
            spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
        ).collect()
        assert len(got) == len(docs)
        for r in got:
            assert (r.n_words, r.n_hit, r.hit_items) == brute_force(r.text, items, 13)
            assert sum(b.bit_count() for b in r.hit_words) == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "kept")], "doc_id long, text string, item_id string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_id) for r in mark_benchmark_words(docs, none).collect()] == [(2, 0, "kept")]
    assert mark_benchmark_words(docs.limit(0), none).count() == 0
