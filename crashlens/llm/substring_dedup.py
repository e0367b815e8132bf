"""Removal of passages that already occurred earlier in the corpus.

Every run of ``window`` consecutive words is a window. A word is removed when a
window that covers it has the same words as a window that starts earlier, in a
document with a smaller id or further up in the same document.

A count-min sketch, merged over all partitions, bounds how often each window
can occur. To keep it small it counts the windows' *anchors*: the run of a few
words in a window with the smallest hash, which equal windows share and which
only about a seventh of all positions are. A second pass drops the windows
whose anchor occurs once and groups the rest exactly, so no repeat is lost.

Windows that a task has already seen earlier in its own rows are settled there.
A task therefore sends each distinct window at most once, and a passage that
sits in a third of all documents is no larger group than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.sketch import build_sketch
from crashlens.llm.words import (
    WHITESPACE,
    byte_table,
    chunks,
    grams,
    mixed,
    sliding_min,
    split_words,
    within_texts,
)

_U64 = np.uint64
_NO_ID = np.iinfo(np.int64).min
#: Windows that one grouping task takes at most, on average.
_GROUP_WINDOWS = 4_000_000

_SPANS = pa.schema([("bucket", pa.int32()), ("doc", pa.int64()), ("print", pa.int64()), ("body", pa.binary())])
_SPANS_DDL = "bucket int, doc long, print long, body binary"


def _anchors(codes: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The short runs of each window and the smallest of them."""
    runs = grams(codes, length)
    return runs, sliding_min(runs, window - length + 1)


def _fingerprints(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One code per text, from its words in order."""
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes + place * _U64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _runs(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """First index of every run of consecutive starts in one document, and the end."""
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    return np.flatnonzero(new)


def _span_rows(doc, prints, start) -> pa.RecordBatch:
    """Repeated windows, sorted by document and start, as one row of (start, length) runs per document."""
    at = _runs(doc, start) if len(doc) else np.zeros(1, np.int64)
    pairs = np.stack([start[at[:-1]], np.diff(at)], axis=1).astype("<i4")
    owner = doc[at[:-1]]
    cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]])) if len(owner) else [0]
    bodies = [pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    rows = at[cuts[:-1]] if len(owner) else np.zeros(0, np.int64)
    ids = doc[rows]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(ids), -1, np.int32)), pa.array(ids), pa.array(prints[rows]), pa.array(bodies, pa.binary())],
        schema=_SPANS,
    )


def _in_order(codes, doc, prints, start) -> tuple[np.ndarray, np.ndarray]:
    """Order by window, then by where it starts; and which rows repeat an earlier start."""
    order = np.lexsort((start, prints, doc, codes))
    c, d, p, s = codes[order], doc[order], prints[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = c[1:] != c[:-1]
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, (d != d[head]) | (p != p[head]) | (s != s[head])


def _by_place(doc, prints, start) -> np.ndarray:
    return np.lexsort((start, prints, doc))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    anchor: int = 8,
    log2_width: int = 26,
    id_col: str = "doc_id",
    text_col: str = "text",
    output: str = "kept_text",
) -> DataFrame:
    """``docs`` with the words left after removal, joined by one space, and their counts.

    Adds ``output``, ``n_words`` and ``n_removed``, replacing columns of those
    names. Null and empty texts have no words and keep none; texts shorter than
    a window keep all. Rows equal in id and words are one document and get the
    same result; a null id counts as smaller than all others. An empty table
    gives an empty table. ``log2_width`` sizes the sketch (2 ** log2_width / 2
    bytes): a small one sends more windows to be grouped and changes no result.
    """
    table = byte_table(WHITESPACE, lower=False)
    text_only = docs.select(F.col(text_col).cast("string").alias("text"))
    reach = window - anchor + 1

    def anchor_codes(batch):
        for part in chunks(batch, "text"):
            words = split_words(part.column(0), table)
            runs, least = _anchors(words.codes, window, anchor) if len(words.codes) >= window else ([], [])
            if len(least):
                inside = within_texts(words.first, window, len(least))
                # a run counts once if it is the smallest of any window around it, ties included
                least = np.where(inside, least, _U64(0))
                padded = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
                yield runs[~sliding_min(~padded, reach) == runs]

    sketch = build_sketch(text_only, anchor_codes, log2_width)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(sketch)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sketch.added * reach // _GROUP_WINDOWS)

    def settle_here(held):
        codes, least, doc, prints, start = (np.concatenate(x) for x in zip(*held, strict=True))
        order, repeats = _in_order(codes, doc, prints, start)
        again = order[repeats]
        again = again[_by_place(doc[again], prints[again], start[again])]
        yield _span_rows(doc[again], prints[again], start[again])
        # one row stands for all rows of this task that are the same place
        once = order[~repeats]
        once = once[np.concatenate([[True], codes[once][1:] != codes[once][:-1]])] if len(once) else once
        bucket = (mixed(least[once]) % _U64(buckets)).astype(np.int32)
        by = np.lexsort((start[once], doc[once], bucket))
        once, bucket = once[by], bucket[by]
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(once) else [0]
        bodies = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = once[a:b]
            planes = (codes[own], doc[own].astype("<i8"), prints[own].astype("<i8"), start[own].astype("<i4"))
            packed = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) for x in planes[1:]]
            sizes = np.array([len(own), *map(len, packed)], "<i4").tobytes()
            bodies.append(sizes + planes[0].tobytes() + b"".join(packed))
        none = np.zeros(len(bodies), np.int64)
        buckets_of = bucket[cuts[:-1]] if len(once) else np.zeros(0, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets_of), pa.array(none), pa.array(none), pa.array(bodies, pa.binary())], schema=_SPANS
        )

    def repeated_windows(batches):
        counts, held, size = shared.value, [], 0
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column(1), table)
                if len(words.codes) < window:
                    continue
                _, least = _anchors(words.codes, window, anchor)
                at = np.flatnonzero(within_texts(words.first, window, len(least)))
                at = at[counts.rank(least[at]) > 0]
                if not len(at):
                    continue
                owner = np.searchsorted(words.first, at, "right") - 1
                prints = _fingerprints(words.codes, words.first)
                held.append(
                    (
                        grams(words.codes, window)[at],
                        least[at],
                        _ids(part.column(0))[owner],
                        prints[owner],
                        at - words.first[owner],
                    )
                )
                size += len(at)
                if size >= _GROUP_WINDOWS // 2:
                    yield from settle_here(held)
                    held, size = [], 0
        if size:
            yield from settle_here(held)

    def group_exactly(batches):
        held = []
        for batch in batches:
            settled = np.asarray(batch.column(0)) < 0
            if settled.any():
                yield batch.filter(pa.array(settled))
            for body in batch.filter(pa.array(~settled)).column(3).to_pylist():
                n, *sizes = np.frombuffer(body, "<i4", 4)
                planes, at = [np.frombuffer(body, np.uint64, n, 16)], 16 + 8 * int(n)
                for kind, length in zip(("<i8", "<i8", "<i4"), sizes, strict=True):
                    raw = pa.decompress(body[at : at + length], int(n) * int(kind[-1]), codec="zstd", asbytes=True)
                    planes.append(np.frombuffer(raw, kind))
                    at += length
                held.append(planes)
        if held:
            codes, doc, prints, start = (np.concatenate(x) for x in zip(*held, strict=True))
            order, repeats = _in_order(codes, doc, prints, start)
            again = order[repeats]
            again = again[_by_place(doc[again], prints[again], start[again])]
            yield _span_rows(doc[again], prints[again], start[again])

    keyed = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = keyed.mapInArrow(repeated_windows, _SPANS_DDL)
    dealt = F.when(F.col("bucket") < 0, F.xxhash64("doc")).otherwise(F.col("bucket").cast("long"))
    spans = (
        found.repartition(buckets, dealt)
        .mapInArrow(group_exactly, _SPANS_DDL)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("print", "body")).alias("_spans"))
    )

    names = [c for c in docs.columns if c not in (output, "n_words", "n_removed")]
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    joined = docs.select(*names, key.alias("_doc")).join(spans.withColumnRenamed("doc", "_doc"), "_doc", "left")
    counts = [F.lit(0).cast("long").alias(c) for c in ("n_words", "n_removed")]
    schema = joined.select(*names, F.lit("").alias(output), *counts).schema

    def remove(batches):
        for batch in batches:
            for part in chunks(batch, text_col):
                words = split_words(part.column(text_col), table)
                prints = _fingerprints(words.codes, words.first)
                spans = part.column("_spans").to_pylist()
                change = np.zeros(len(words.codes) + 1, np.int64)
                for i, rows in enumerate(spans):
                    own = [np.frombuffer(r["body"], "<i4") for r in rows or () if r["print"] == prints[i]]
                    if own:
                        pairs = np.concatenate(own).reshape(-1, 2) + [words.first[i], window - 1]
                        np.add.at(change, pairs[:, 0], 1)
                        np.add.at(change, pairs[:, 0] + pairs[:, 1], -1)
                keep = np.cumsum(change[:-1]) == 0
                texts = joined_words(words, keep)
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                n = words.counts()
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), texts, pa.array(n), pa.array(n - np.diff(kept))],
                    names=[*names, output, "n_words", "n_removed"],
                )

    return joined.mapInArrow(remove, schema)


def joined_words(words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end = words.start[keep], words.end[keep]
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())[keep]
    size = end - start + 1
    stop = np.cumsum(size)
    out = np.full(int(stop[-1]) if len(stop) else 0, 32, np.uint8)
    source = np.arange(len(out)) + np.repeat(start - (stop - size), size)
    is_space = np.zeros(len(out), bool)
    is_space[stop - 1] = True
    out[~is_space] = words.data[source[~is_space]]
    # the space after a text's last word is left out
    last = np.searchsorted(owner, np.arange(len(words.first) - 1), "right")
    ends = np.concatenate([[0], stop])[last]
    begin = np.concatenate([[0], ends[:-1]])
    drop = ends[ends > begin] - 1
    out = np.delete(out, drop)
    lengths = ends - begin - (ends > begin)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())
