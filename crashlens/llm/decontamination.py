"""Search of documents for passages of benchmark items.

A window is a run of consecutive words of an item, and a document word is hit
when it lies in any occurrence of a window. The search is Wu and Manber's for
many patterns, on words instead of letters: a shift table tells for the last two
words under the cursor how far the next possible end of a window is, so most
positions are never looked at; where the shift is zero, windows that end in the
same two words are compared word by word. All texts of a batch are cut into
short lanes whose cursors numpy moves together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import NOT_ALPHANUMERIC, byte_table, chunks, mixed, split_words

_U64 = np.uint64
_TABLE_BITS = 20
_LANE = 64
#: Item words searched in one pass; more items take further passes.
PASS_WORDS = 2_000_000


def _block(codes: np.ndarray, end: np.ndarray, words: int) -> np.ndarray:
    """Code of the last ``words`` (one or two) words up to ``end``."""
    last = codes[end]
    return mixed(last * _U64(3) + codes[end - 1]) if words == 2 else last


class WindowSearcher:
    """Finds all occurrences of windows of one length."""

    def __init__(self, windows: np.ndarray, owners: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        flat, count = windows.ravel(), len(windows)
        self.shift = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.uint8)
        for end in range(self.block - 1, self.length):
            codes = _block(flat, np.arange(count) * self.length + end, self.block)
            at = (codes >> _U64(64 - _TABLE_BITS)).astype(np.int64)
            np.minimum.at(self.shift, at, np.uint8(self.length - 1 - end))
        suffix = _block(flat, np.arange(count) * self.length + self.length - 1, self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.windows, self.owners = suffix[order], windows[order], owners[order]

    def _possible_ends(self, codes: np.ndarray) -> np.ndarray:
        cursor = np.arange(0, len(codes), _LANE)
        stop = np.minimum(cursor + _LANE, len(codes))
        cursor = np.maximum(cursor, self.length - 1)
        found = []
        while True:
            on = cursor < stop
            if not on.all():
                cursor, stop = cursor[on], stop[on]
            if not len(cursor):
                return np.concatenate(found) if found else np.zeros(0, np.int64)
            at = (_block(codes, cursor, self.block) >> _U64(64 - _TABLE_BITS)).astype(np.int64)
            shift = self.shift[at]
            found.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)

    def occurrences(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of occurrences inside one text, and the items that own them."""
        ends = self._possible_ends(codes)
        suffix = _block(codes, ends, self.block)
        low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, "right")
        size = high - low
        start = np.repeat(ends, size) - self.length + 1
        window = np.arange(len(start)) + np.repeat(low - (np.cumsum(size) - size), size)
        text_end = first[np.searchsorted(first, start, "right")] if len(start) else start
        for k in range(self.length):
            same = (codes[start + k] == self.windows[window, k]) & (start + self.length <= text_end)
            start, window, text_end = start[same], window[same], text_end[same]
        return start, self.owners[window]


def _searchers(texts: list[str], window: int, table: np.ndarray) -> list[WindowSearcher]:
    words = split_words(pa.array(texts, pa.string()), table)
    by_length: dict[int, list] = {}
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        length = min(window, b - a)
        if length:
            own = np.lib.stride_tricks.sliding_window_view(words.codes[a:b], length)
            by_length.setdefault(length, []).append((own, np.full(len(own), item)))
    return [WindowSearcher(*(np.concatenate(x) for x in zip(*own, strict=True))) for own in by_length.values()]


def mark_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with the words that lie in windows of ``benchmark`` items.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    An item of fewer than ``window`` words is one window; one without words has
    none. Adds ``n_words``, ``n_hit``, ``hit_words`` (one bit a word) and
    ``hit_items`` (ids of the items found, as sorted strings), replacing columns
    of those names. Null and empty texts have no words. Items with a null id
    are named by an empty string; items that share an id count as one. Rows are
    judged one by one, so repeated rows get equal results.

    Items are sent to the tasks in blocks of ``PASS_WORDS`` words; a benchmark of
    any size is searched whole, in as many passes as it has blocks.
    """
    added = ("n_words", "n_hit", "hit_words", "hit_items")
    names = [c for c in docs.columns if c not in added]
    bits, items = F.lit(b"").cast("binary"), F.array().cast("array<string>")
    zero = F.lit(0).cast("long")
    marked = docs.select(*names, zero.alias("n_words"), zero.alias("n_hit"), bits.alias("hit_words"), items.alias("hit_items"))
    for block in _blocks(benchmark, item_col, item_text_col):
        marked = marked.mapInArrow(_search(marked, block, window, names, text_col), marked.schema)
    return marked


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """Items in blocks of bounded size; at least one block, which may be empty."""
    ids, texts, size, sent = [], [], 0, False
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (item_col, text_col)]
    for item, text in benchmark.select(*columns).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text) // 2 + 1
        if size >= PASS_WORDS:
            yield ids, texts
            ids, texts, size, sent = [], [], 0, True
    if ids or not sent:
        yield ids, texts


def _search(marked: DataFrame, block, window: int, names: list[str], text_col: str):
    shared = marked.sparkSession.sparkContext.broadcast(block)
    table = byte_table(NOT_ALPHANUMERIC)

    def search(batches):
        ids, texts = shared.value
        searchers = _searchers(texts, window, table)
        for batch in batches:
            for part in chunks(batch, text_col):
                words = split_words(part.column(text_col), table)
                change = np.zeros(len(words.codes) + 1, np.int64)
                found = set()
                for searcher in searchers:
                    start, owner = searcher.occurrences(words.codes, words.first)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + searcher.length, -1)
                    text = np.searchsorted(words.first, start, "right") - 1
                    found.update(zip(text.tolist(), owner.tolist(), strict=True))
                hit = np.cumsum(change[:-1]) > 0
                items = [set(x) for x in part.column("hit_items").to_pylist()]
                for text, owner in found:
                    items[text].add(ids[owner])
                masks, n_hit = [], []
                for i, before in enumerate(part.column("hit_words").to_pylist()):
                    own = np.packbits(hit[words.first[i] : words.first[i + 1]])
                    if before:
                        own = own | np.frombuffer(before, np.uint8)
                    masks.append(own.tobytes())
                    n_hit.append(int(np.unpackbits(own).sum()))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in names),
                        pa.array(words.counts()),
                        pa.array(n_hit, pa.int64()),
                        pa.array(masks, pa.binary()),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    names=[*names, "n_words", "n_hit", "hit_words", "hit_items"],
                )

    return search
