import os
import random
import sys

import pytest

from crashlens.llm.bpe import Encoder, Vocabulary, decode_ids, encode_texts


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def made_up_texts():
    """Made-up texts: words in several scripts, white space of all kinds, control characters, specials."""
    rnd = random.Random(4)
    scripts = "etaoinshrdlu ETAOIN éüßñ 0123 .,'!?&%$# \n\t \r\x0b\x1c\x1d\x85\xa0 ​　 日本語 пример עברית 🙂👩‍👧 ½²Ⅷ ́̈ \x00\x7f"
    texts = ["".join(rnd.choice(scripts) for _ in range(rnd.randrange(60))) for _ in range(3000)]
    common = "the of and tion ing ed er an in re on at en es or te ti hat here's they'll I'M we've 'S".split(" ")
    texts += [rnd.choice(["", " "]).join(rnd.choice(common) for _ in range(rnd.randrange(40))) for _ in range(3000)]
    texts += ["", "   ", "a  b", "a<|endoftext|> b<|endoftext|><|endoftext|>", " <|endoftext|>\n\n", "<|endoftext|", "ab" * 3000, "the " * 5000]
    return texts


def test_equals_the_tokenizers_library(path):
    from tokenizers import Tokenizer

    texts, library = made_up_texts(), Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(Vocabulary(file.read()))
    ids, first = encoder.encode(texts)
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_verification_matches_exact_merging(path):
    with open(path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    rnd = random.Random(5)
    words = ["".join(rnd.choice("aaabeinorst") for _ in range(rnd.randrange(1, 14))).encode() for _ in range(20000)]
    assert vocabulary.encode_words(words) == [vocabulary.exact(w) for w in words]
    assert any(vocabulary.greedy(w) != vocabulary.exact(w) for w in words)


def test_round_trip_with_odd_rows(spark, path):
    rows = [(i, t, 0) for i, t in enumerate(made_up_texts()[::40])] + [(None, None, 1), (1, "copy", 2), (1, "copy", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded_text int")
    got = decode_ids(encode_texts(df, path), path).collect()
    assert len(got) == len(rows)
    assert all(r.decoded_text == (r.text or "") for r in got)
    assert decode_ids(encode_texts(df.limit(0), path), path).count() == 0
    broken = spark.createDataFrame([([128 + 40, None, sys.maxsize % 10**9],), (None,)], "token_ids array<int>")
    assert [r.decoded_text for r in decode_ids(broken, path).collect()][1] == ""
