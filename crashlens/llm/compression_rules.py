"""Quality rules on how well texts compress, beside a few plain counts.

Ordinary prose shrinks by a factor that depends on its length and little else.
Repetitive text shrinks far more, random characters hardly at all. Each text is
compressed as a whole, which finds repeats far apart, and in fixed chunks, which
finds bad stretches inside a good text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import WHITESPACE, byte_table, chunks, grams, mixed, split_words, text_buffers, within_texts

CHUNK = 2048
#: Size in bytes from which a band holds, and the lowest and highest ratio it allows.
#: Shorter texts have no band, as the format's own bytes outweigh them.
BANDS = (
    (128, 0.85, 2.5),
    (256, 1.0, 3.0),
    (512, 1.2, 3.6),
    (1024, 1.4, 4.3),
    (2048, 1.5, 5.5),
    (4096, 1.6, 6.5),
    (16384, 1.6, 8.0),
)
#: Share of a text's bytes that may lie in chunks outside their band.
BAD_CHUNKS = 0.25
SYMBOLS = b"#*$%&|<>"

_WORD = byte_table(WHITESPACE, lower=False)
_LINE = byte_table(b"\n", lower=False)
_LETTER = np.array([_WORD[b] != 0 and not 0x80 <= b < 0xC0 for b in range(256)])
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_MEASURES = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "compression: double, bad_chunks: double, in_band: boolean>"
)


def in_band(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes may shrink by ``ratio``."""
    own = [(low, high) for least, low, high in BANDS if size >= least]
    return not own or own[-1][0] <= ratio <= own[-1][1]


def _repeats(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of the same text, and which equal any other one."""
    key = codes + mixed(owner.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, any_other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return later, later | any_other


def _per_text(hits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of true entries of each text."""
    return np.diff(np.searchsorted(np.flatnonzero(hits), first))


def _word_repeats(words) -> np.ndarray:
    """Words of each text in runs of three that the text holds at least twice."""
    runs = grams(words.codes, 3)
    own = np.flatnonzero(within_texts(words.first, 3, len(runs)))
    owner = np.searchsorted(words.first, own, "right")
    start = own[_repeats(runs[own], owner)[1]]
    hit = np.zeros(len(words.codes), bool)
    for k in range(3):
        hit[start + k] = True
    return _per_text(hit, words.first)


def _line_repeats(words, lines) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    worded = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    owner = np.repeat(np.arange(len(lines.first) - 1), lines.counts())
    later, _ = _repeats(lines.codes, owner)
    return _per_text(later & worded, lines.first)


def _compression(text: memoryview, compressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of bytes in chunks outside their band, and the verdict."""
    size = len(text)
    if not size:
        return 1.0, 0.0, True
    ratio = size / len(compressor.compress(text))
    bad = 0
    if size > CHUNK:
        for at in range(0, size, CHUNK):
            piece = text[at : at + CHUNK]
            if not in_band(len(piece), len(piece) / len(compressor.compress(piece))):
                bad += len(piece)
    return ratio, bad / size, in_band(size, ratio) and bad <= BAD_CHUNKS * size


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Counts, compression and verdict of every text of an Arrow column."""
    words, lines = split_words(texts, _WORD), split_words(texts, _LINE)
    offsets, data = text_buffers(texts)
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    whole = memoryview(np.ascontiguousarray(data))
    found = [_compression(whole[a:b], compressor) for a, b in spans]
    columns = {
        "n_words": words.counts(),
        "word_chars": [np.count_nonzero(_LETTER[data[a:b]]) for a, b in spans],
        "n_symbols": [np.count_nonzero(_SYMBOL[data[a:b]]) for a, b in spans],
        "n_dup_lines": _line_repeats(words, lines),
        "n_repeat_words": _word_repeats(words),
    }
    arrays = [pa.array(x, pa.int64()) for x in columns.values()]
    arrays += [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.float64(), pa.float64(), pa.bool_()))]
    return pa.StructArray.from_arrays(arrays, [*columns, "compression", "bad_chunks", "in_band"])


def judge_compression(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeats: int = 50) -> DataFrame:
    """``docs`` with counts and a verdict on every text.

    Adds, replacing columns of those names: ``n_words`` (runs without white
    space), ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    runs of three that the text holds at least twice), ``compression`` (bytes by
    compressed bytes), ``bad_chunks`` (share of bytes in chunks outside their
    band), ``base_failed`` and ``kept``. A text fails at the base with fewer than
    ``min_words`` words or more than ``max_repeats`` percent repeated ones. It is
    kept if it passes there, its compression lies in the band of its length, and
    at most ``BAD_CHUNKS`` of it lies in chunks outside theirs.

    A null or empty text has no words and fails. Rows are judged one by one, so
    repeated rows get equal results, and an empty table stays empty.
    """

    @F.arrow_udf(_MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        pieces = chunks(pa.record_batch([texts], ["text"]), "text")
        return pa.concat_arrays([measure_texts(x.column("text")) for x in pieces] or [measure_texts(texts)])

    judged = docs.withColumn("_measures", measures(F.col(text_col).cast("string")))
    m = judged["_measures"]
    failed = (m["n_words"] < min_words) | (m["n_repeat_words"] * 100 > m["n_words"] * max_repeats)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "compression", "bad_chunks")
    added = {name: m[name] for name in counts} | {"base_failed": failed, "kept": ~failed & m["in_band"]}
    return judged.withColumns(added).drop("_measures")
