"""Frequency sketches of 64-bit codes, merged over all partitions.

A count-min sketch of fixed size: each code adds one to a cell of every row,
so the smallest of its cells is never below its true count. Each task sends the
cells it touched, compressed, to one of many merging tasks; what is kept and
broadcast is only the rank of each count, two bits a cell, whatever the size of
the corpus. A fuller sketch overestimates more codes, which costs the
caller work but never loses a repeated code.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.words import mixed

SEGMENTS = 64
#: Counts at which the rank of a code rises: unique, repeated, common, very common.
RANKS = (2, 8, 64)
_FLUSH = 1 << 22
_U64 = np.uint64


def _cells(codes: np.ndarray, row: int, log2_width: int) -> np.ndarray:
    spread = codes if row == 0 else mixed(codes + _U64(row))
    return (spread >> _U64(64 - log2_width)).astype(np.int64)


class Sketch:
    """Merged ranks of counts: 0 for codes seen once, up to 3 for very common ones.

    The driver only holds and sends the compressed segments; a task unpacks them.
    """

    def __init__(self, segments: dict[int, bytes], depth: int, log2_width: int, added: int):
        self.segments, self.depth, self.log2_width, self.added = segments, depth, log2_width, added

    @functools.cached_property
    def rows(self) -> list[np.ndarray]:
        size = (1 << self.log2_width) // SEGMENTS // 4
        rows = [np.zeros(SEGMENTS * size, np.uint8) for _ in range(self.depth)]
        for key, packed in self.segments.items():
            row, segment = divmod(key, SEGMENTS)
            raw = pa.decompress(packed, size, codec="zstd", asbytes=True)
            rows[row][segment * size : (segment + 1) * size] = np.frombuffer(raw, np.uint8)
        return rows

    def rank(self, codes: np.ndarray) -> np.ndarray:
        """Upper bound of the count rank of each code."""
        best = None
        for row, packed in enumerate(self.rows):
            cell = _cells(codes, row, self.log2_width)
            rank = (packed[cell >> 2] >> ((cell & 3) * 2).astype(np.uint8)) & 3
            best = rank if best is None else np.minimum(best, rank)
        return best


def _pack(codes: list[np.ndarray], depth: int, log2_width: int) -> Iterator[dict]:
    joined = np.concatenate(codes)
    width = (1 << log2_width) // SEGMENTS
    for row in range(depth):
        cells, counts = np.unique(_cells(joined, row, log2_width), return_counts=True)
        bounds = np.searchsorted(cells, np.arange(SEGMENTS + 1) * width)
        for segment in range(SEGMENTS):
            own = slice(bounds[segment], bounds[segment + 1])
            if own.start == own.stop:
                continue
            steps = np.diff(cells[own], prepend=segment * width).astype("<u4").view(np.uint8).reshape(-1, 4)
            planes = np.concatenate([steps.T.ravel(), np.minimum(counts[own], 255).astype(np.uint8)])
            yield {
                "segment": row * SEGMENTS + segment,
                "cells": pa.compress(planes.tobytes(), codec="zstd", asbytes=True),
                "size": own.stop - own.start,
                "added": int(counts[own].sum()) if row == 0 else 0,
            }


_PARTS = pa.schema([("segment", pa.int32()), ("cells", pa.binary()), ("size", pa.int64()), ("added", pa.int64())])


def build_sketch(
    df: DataFrame, codes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], log2_width: int = 26, depth: int = 2
) -> Sketch:
    """Sketch of all codes that ``codes_of`` finds in the batches of ``df``.

    Unpacked, the result takes ``depth * 2 ** log2_width / 4`` bytes in each task
    that uses its broadcast; the driver holds less.
    """

    def partial(batches):
        held, size = [], 0
        for batch in batches:
            for codes in codes_of(batch):
                held.append(codes)
                size += len(codes)
                if size >= _FLUSH:
                    yield pa.RecordBatch.from_pylist(list(_pack(held, depth, log2_width)), _PARTS)
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_pylist(list(_pack(held, depth, log2_width)), _PARTS)

    width = (1 << log2_width) // SEGMENTS

    def merge(batches):
        sums: dict[int, np.ndarray] = {}
        added: dict[int, int] = {}
        for batch in batches:
            for part in batch.to_pylist():
                n, key = part["size"], part["segment"]
                planes = np.frombuffer(pa.decompress(part["cells"], 5 * n, codec="zstd", asbytes=True), np.uint8)
                steps = np.ascontiguousarray(planes[: 4 * n].reshape(4, n).T).view("<u4").ravel()
                total = sums.setdefault(key, np.zeros(width, np.uint8))
                at = np.cumsum(steps, dtype=np.int64)
                total[at] = np.minimum(total[at].astype(np.uint16) + planes[4 * n :], 255).astype(np.uint8)
                added[key] = added.get(key, 0) + part["added"]
        for key, total in sums.items():
            rank = np.searchsorted(RANKS, total, "right").astype(np.uint8).reshape(-1, 4)
            packed = rank[:, 0] | rank[:, 1] << 2 | rank[:, 2] << 4 | rank[:, 3] << 6
            row = {"segment": key, "cells": pa.compress(packed.tobytes(), codec="zstd", asbytes=True), "size": width, "added": added[key]}
            yield pa.RecordBatch.from_pylist([row], _PARTS)

    parts = df.mapInArrow(partial, "segment int, cells binary, size long, added long")
    merged = parts.repartition(SEGMENTS, "segment").mapInArrow(merge, parts.schema)
    found = merged.select("segment", "cells", "added").toArrow()
    segments = {key: cells for key, cells in zip(found["segment"].to_pylist(), found["cells"].to_pylist(), strict=True)}
    return Sketch(segments, depth, log2_width, sum(found["added"].to_pylist()))
