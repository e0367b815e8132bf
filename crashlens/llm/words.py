"""Words of whole Arrow text columns as 64-bit codes, computed with numpy.

Splitting and hashing work on the bytes of many texts at once, so a task spends
a few nanoseconds a byte and never holds a Python string per word. Equal words
have equal codes; different words share a code with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15 | 1)
_GRAM_BASE = _U64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Translation of each byte: separators to 0, A-Z to a-z if ``lower``, the rest unchanged.

    NUL itself only counts as a word byte if it is not a separator; it then
    maps to 255, a byte that UTF-8 text never holds.
    """
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 255
    table[list(separators)] = 0
    return table


WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())


class Words(NamedTuple):
    """Words of some texts: ``codes[first[i]:first[i + 1]]`` are those of text ``i``.

    ``start`` and ``end`` are the words' byte positions in ``data``.
    """

    codes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def _powers(base: int) -> np.ndarray:
    table = np.full(CHUNK_BYTES + 1, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_UP, _DOWN = _powers(int(_BASE)), _powers(pow(int(_BASE), -1, 1 << 64))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; nulls have no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], raw[offsets[0] : offsets[-1]]


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of ``texts`` as separated and folded by ``table``.

    Bytes are worked on in pieces of ``CHUNK_BYTES``, so a very long text takes
    little more memory than its words' codes and positions.
    """
    offsets, data = text_buffers(texts)
    starts, ends, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low in range(0, len(data), CHUNK_BYTES):
        start, end, code = _runs(table[data[low : low + CHUNK_BYTES]], offsets - low)
        starts.append(start + low)
        ends.append(end + low)
        sums.append(code)
    start, end, codes = _joined(np.concatenate(starts), np.concatenate(ends), np.concatenate(sums), offsets)
    return Words(mixed(codes), np.searchsorted(start, offsets), start, end, data)


def _runs(folded: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of every run of word bytes, cut at ``borders``."""
    n = len(folded)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = folded != 0
    bounds = np.zeros(n + 1, bool)
    bounds[borders[(borders >= 0) & (borders <= n)]] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | bounds))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | bounds))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[folded] * _UP[:n], out=total[1:])
    return start, end, (total[end] - total[start]) * _DOWN[start]


def _joined(start, end, codes, offsets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs with those joined that only the border between two pieces parts."""
    at = np.flatnonzero((start[1:] == end[:-1]) & (start[1:] % CHUNK_BYTES == 0)) + 1
    at = at[~np.isin(start[at], offsets)]
    if not len(at):
        return start, end, codes
    head = np.ones(len(start), bool)
    head[at] = False
    first = np.flatnonzero(head)
    lead = start[first[np.searchsorted(first, at) - 1]]
    codes[at] *= np.array([pow(int(_BASE), int(x), 1 << 64) for x in start[at] - lead], np.uint64)
    return start[first], end[np.append(first[1:], len(end)) - 1], np.add.reduceat(codes, first)


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``CHUNK_BYTES`` each; a longer text is a slice alone."""
    offsets, _ = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, at + 1), batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of every run of ``n`` consecutive words (none if there are fewer)."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    size = len(codes) - n + 1
    total, length = None, 0
    power, span, scale = codes, 1, _GRAM_BASE
    rest = n
    while rest:
        if rest & 1:
            part = power[length : length + size]
            total = part.copy() if total is None else total * scale + part
            length += span
        rest >>= 1
        if rest:
            power = power[:-span] * scale + power[span:]
            span, scale = span * 2, _U64(int(scale) ** 2 % (1 << 64))
    return mixed(total + _U64(n))


def within_texts(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` windows of ``n`` words lie inside a single text."""
    if not size:
        return np.zeros(0, bool)
    owner_end = np.repeat(first[1:], np.diff(first))[:size]
    return np.arange(size) + n <= owner_end


def sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` consecutive values."""
    size, span = len(x) - n + 1, 1
    while span * 2 <= n:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:size], x[n - span : n - span + size])
