"""Documents ranked for short texts by the words they share, with K2-treaps.

The words of the queries and the documents form a grid whose cells hold how much
an occurrence adds to a document's score. The grid is stored as a compressed
quadtree: only squares that hold anything exist, each with a mask of its four
quarters and the largest value below it. A query follows the rows of all its
words down at once. It opens ranges of documents in the order of the largest
score they allow, and stops when none can reach its k-th best document.

Documents are read once, to find the words that queries ask for. Each task then
builds treaps over ranges of documents of bounded size, and only their best
documents are ranked against each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.components import stored
from crashlens.llm.words import NOT_ALPHANUMERIC, byte_table, chunks, split_words

#: Occurring words that one treap holds, and documents.
TREAP_CELLS = 1 << 21
TREAP_DOCUMENTS = 1 << 17
#: Distinct words of queries that are searched at once; more are searched in several passes.
PASS_TERMS = 1 << 20
#: Document ranges that a search opens together.
_OPENED = 256

_TERMS = byte_table(NOT_ALPHANUMERIC)
_POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<long>"
_LISTS = (pa.list_(pa.int32()), pa.list_(pa.int64()))


class Treap:
    """A grid of values as a quadtree that keeps the maximum of every square.

    Cell 0 stands for all squares without values; the root is ``root``.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(rows.max(initial=0)), int(columns.max(initial=0)), 1).bit_length()
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            codes |= ((columns >> bit) & 1) << (2 * bit) | ((rows >> bit) & 1) << (2 * bit + 1)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        levels = [(np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64), values)]
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            masks = np.bitwise_or.reduceat(np.left_shift(1, codes & 3), first).astype(np.uint8)
            values = np.maximum.reduceat(values, first)
            levels.append((masks, first, values))
            codes = codes[first] >> 2
        # levels follow each other from the leaves up, after the empty cell
        start, masks, children, largest = 1, [np.zeros(1, np.uint8)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        below = 0
        for mask, first, value in levels:
            masks.append(mask)
            children.append(first + below)
            largest.append(value)
            below, start = start, start + len(mask)
        self.masks, self.children, self.largest = map(np.concatenate, (masks, children, largest))
        self.root = start - 1

    def _quarter(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell, or the empty cell."""
        mask = self.masks[cells]
        before = np.bitwise_count(mask & ((1 << quarter) - 1).astype(np.uint8))
        return np.where((mask >> quarter) & 1 == 1, self.children[cells] + before, 0)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the largest weighted sums over ``rows`` above 0, smaller columns first among equals."""
        cells = np.full((1, len(rows)), self.root)
        column, depth, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.largest[cells] @ weights
        found, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(bound):
            opened = np.zeros(len(bound), bool)
            opened[np.argpartition(-bound, _OPENED)[:_OPENED] if len(bound) > _OPENED else slice(None)] = True
            row_bit = (rows >> (self.height - 1 - depth[opened])[:, None]) & 1
            halves = [self._quarter(cells[opened], 2 * row_bit + side) for side in (0, 1)]
            inner = np.concatenate(halves)
            inner_column = np.concatenate([2 * column[opened] + side for side in (0, 1)])
            inner_depth = np.tile(depth[opened] + 1, 2)
            inner_bound = self.largest[inner] @ weights
            done = inner_depth == self.height
            if done.any():
                scored = done & (inner_bound >= least)
                found, scores = np.append(found, inner_column[scored]), np.append(scores, inner_bound[scored])
                top = np.lexsort((found, -scores))[:k]
                found, scores = found[top], scores[top]
                if len(top) == k:
                    least = int(scores[-1])
            go_on, wait = ~done & (inner_bound >= least), ~opened & (bound >= least)
            cells = np.concatenate([cells[wait], inner[go_on]])
            column = np.append(column[wait], inner_column[go_on])
            depth = np.append(depth[wait], inner_depth[go_on])
            bound = np.append(bound[wait], inner_bound[go_on])
        return found, scores


def _lists(owner: np.ndarray, n: int, *values: np.ndarray) -> list[pa.Array]:
    """``values`` as list columns of ``n`` rows, by their ascending ``owner``."""
    offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(v, t.value_type)) for v, t in zip(values, _LISTS, strict=True)]


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_id`` and ``term``, the code of each distinct word of each query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "text"):
                words = split_words(piece.column("text"), _TERMS)
                owner = np.repeat(np.arange(piece.num_rows), words.counts())
                yield pa.record_batch([piece.column("item_id").take(pa.array(owner)), pa.array(words.codes.view(np.int64))], ["item_id", "term"])

    texts = queries.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["item_id"].dataType.simpleString()
    return stored(texts.mapInArrow(split, f"item_id {id_type}, term long").distinct(), "query_terms")


def _postings(docs: DataFrame, vocabulary) -> DataFrame:
    """Number of words of every document with any, and how often it holds each word of the ``vocabulary``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for piece in chunks(batch, "text"):
                words = split_words(piece.column("text"), _TERMS)
                place = np.minimum(np.searchsorted(known, words.codes), len(known) - 1)
                asked = known[place] == words.codes
                owner = np.repeat(np.arange(piece.num_rows), words.counts())[asked]
                cells, counts = np.unique(owner * len(known) + place[asked], return_counts=True)
                lists = _lists(cells // len(known), piece.num_rows, cells % len(known), counts)
                yield pa.record_batch([piece.column("doc_id"), pa.array(words.counts()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return stored(docs.mapInArrow(counted, _POSTINGS).filter("n_terms > 0"), "postings")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables that each fit a treap."""
    held, cells, rows = [], 0, 0
    for batch in batches:
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = int(np.searchsorted(ends, before + TREAP_CELLS - cells, "right"))
            to = min(max(to, at if held else at + 1), at + TREAP_DOCUMENTS - rows, batch.num_rows)
            if to > at:
                held.append(batch.slice(at, to - at))
                cells, rows, at = cells + int(ends[to - 1]) - before, rows + to - at, to
            if at < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, cells, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _searching(shared, total_terms: int, total_docs: int, k: int):
    """Finds the best documents of each range for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, first, terms = shared.value
        for part in _ranges(batches):
            part = part.sort_by("doc_id").combine_chunks()
            counts = part["counts"].combine_chunks()
            length = 100 - 50 + (50 * part["n_terms"].to_numpy().astype(object) * total_docs // total_terms).astype(np.int64)
            column = np.repeat(np.arange(len(part)), counts.value_lengths().to_numpy(zero_copy_only=False))
            tf = counts.flatten().to_numpy()
            if not len(tf):
                continue
            treap = Treap(part["terms"].combine_chunks().flatten().to_numpy().astype(np.int64), column, 10**9 * tf // (1000 * tf + 20 * length[column]))
            for query in range(len(first) - 1):
                own = terms[first[query] : first[query + 1]]
                found, scores = treap.best(own, weights[own], k)
                if len(found):
                    ids = part["doc_id"].take(pa.array(found)).combine_chunks()
                    yield pa.record_batch([pa.array(np.full(len(found), query)), ids, pa.array(scores)], ["query", "doc_id", "score"])

    return search


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents of highest score for every query, in whole numbers.

    Words are runs of ASCII letters, digits and all other characters beyond
    ASCII; A-Z count as a-z. A word that fewer documents hold weighs more, and its
    repeats in a document add ever less, the sooner so the shorter the document.

    Returns the query's id, ``rank`` (from 1), ``doc_id`` and ``score``. Equal
    scores go by ascending id, and documents without an id come last among them.
    Documents with score 0 are left out. Null and empty texts have no words: such
    a document is never found and such a query finds nothing. Repeated document
    rows each have a rank. Rows of queries that share an id are one query with the
    words of all.
    """
    spark = docs.sparkSession
    asked = _query_terms(queries, query_id_col, query_text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    passes = asked.count() // PASS_TERMS + 1
    found = None
    for one in range(passes):
        chosen = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == one).orderBy("item_id").toArrow()
        if chosen.num_rows:
            best = _search_pass(texts, chosen, k).withColumnRenamed("item_id", query_id_col)
            found = best if found is None else found.unionByName(best)
    if found is None:
        id_type = asked.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"`{query_id_col}` {id_type}, rank int, doc_id long, score long")
    return found


def _search_pass(texts: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The best documents for the queries whose words are ``asked``, which are sorted by query."""
    spark = texts.sparkSession
    vocabulary, terms = np.unique(asked["term"].to_numpy().view(np.uint64), return_inverse=True)
    ids = asked["item_id"].combine_chunks().dictionary_encode("encode")
    first = np.append(np.flatnonzero(np.diff(ids.indices.to_numpy(), prepend=-1)), len(ids))
    words = spark.sparkContext.broadcast(vocabulary)
    postings = _postings(texts, words)
    words.unpersist()
    total_docs, total_terms = postings.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in zip(held["term"].to_pylist(), held["count"].to_pylist(), strict=True):
        weights[term] = math.floor(1000 * math.log((2 * total_docs + 2) / (2 * n + 1)))
    shared = spark.sparkContext.broadcast((weights, first, terms))
    search = _searching(shared, total_terms or 1, total_docs, k)
    best = stored(postings.mapInArrow(search, "query long, doc_id long, score long"), "best_documents")
    shared.unpersist()
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": np.arange(len(first) - 1), "item_id": ids.dictionary}))
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
