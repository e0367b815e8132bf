"""Exact similarity join of documents on word shingles, by a token-group matrix.

Documents are linked when the Jaccard similarity of their shingle sets reaches
``threshold`` percent. The join finds the components of these links without
comparing all members of a large group with each other:

1. A sketch of fixed size ranks shingles from unique to very common. Each set is
   ordered by that rank. Two similar sets must share a shingle among their
   first, rarest ones; shingles that occur once cannot be shared, so most
   documents are done here.
2. Documents that share a rare shingle are compared with the one among them
   whose shingles are the most repeated, as an original is among its edited
   copies. The documents around such an original form a group, linked or not.
3. The matrix holds each group's rare shingles and the union of its members'
   sets. Documents that share a rare shingle with a group they are not wholly
   linked to are held against the union: only if the overlap could still reach
   the threshold is the group opened and its members compared. A task compares
   many documents with many members by one matrix product, and returns no more
   links than it takes to connect them.

Step 3 covers every pair that step 2 left out, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components, stored
from crashlens.llm.sketch import build_sketch
from crashlens.llm.words import WHITESPACE, byte_table, chunks, grams, mixed, split_words

_U64 = np.uint64
#: Shingles of the members that one task holds, and of the documents it compares with them.
GROUP_CODES, ASKED_CODES = 1 << 20, 1 << 21
#: Shingles whose union is one column range of the matrix, and the sets that it may hold.
_UNION_CODES, _UNION_SETS = 1 << 15, 1 << 10
_CELLS = 1 << 23


def shingle_sets(texts: pa.Array, table: np.ndarray, words_in: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of each text, joined, and where each text's begin."""
    words = split_words(texts, table)
    counts = words.counts()
    owner, codes = [], []
    for n in range(1, words_in + 1):
        found = grams(words.codes, n)
        if n < words_in:
            own = np.flatnonzero(counts == n)
            at = words.first[own]
        else:
            own = np.repeat(np.arange(len(counts)), np.maximum(counts - n + 1, 0))
            size = np.maximum(counts - n + 1, 0)
            at = np.arange(len(own)) + np.repeat(words.first[:-1] - (np.cumsum(size) - size), size)
        owner.append(own)
        codes.append(found[at])
    owner, codes = np.concatenate(owner), np.concatenate(codes)
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _prints(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One code per set, whatever the order of its members."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes + _U64(1)), dtype=np.uint64)])
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _lists(values: pa.Array, first: np.ndarray) -> pa.Array:
    """One list per set, null where it has no members."""
    lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)
    return pc.if_else(pa.array(np.diff(first) > 0), lists, None)


# ``codes`` are the shingles that may occur in other sets, rarest first; the first
# ``rare`` of them find similar sets, the first ``indexed`` ones sets at least as large
_SETS_DDL = "row long, doc long, size long, print long, weight int, rare int, indexed int, codes array<long>"


def _similar(threshold: int):
    both = F.size(F.array_intersect("codes_a", "codes_b")).cast("long")
    return both * 100 >= F.lit(threshold) * (F.col("size_a") + F.col("size_b") - both)


def _columns(sets: pa.Table, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all sets, where each set's begin, the whole size of each set, and its root."""
    codes = sets[f"{prefix}codes"].combine_chunks()
    length = pc.list_value_length(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(length)])
    return codes.flatten().to_numpy(), first, sets[f"{prefix}size"].to_numpy(), sets[f"{prefix}root"].to_numpy()


def _ranges(first: np.ndarray, codes: int, sets: int):
    """Ranges of at most ``sets`` sets that hold at most ``codes`` codes, or one set."""
    at = 0
    while at < len(first) - 1:
        to = max(at + 1, min(at + sets, int(np.searchsorted(first, first[at] + codes, "right")) - 1))
        yield at, to
        at = to


def linked_groups(members: pa.Table, asked: pa.Table, threshold: int) -> list[tuple[int, int]]:
    """Pairs of different roots that connect all similar sets of ``members`` and ``asked``."""
    codes, first, size, roots = _columns(members)
    asked_codes, asked_first, asked_size, asked_roots = _columns(asked, "asked_")
    owner = np.repeat(np.arange(len(asked_size)), np.diff(asked_first))
    top: dict[int, int] = {}

    def find(x):
        while x in top:
            x = top[x]
        return x

    links = []
    for a, b in _ranges(first, _UNION_CODES, _UNION_SETS):
        union, column = np.unique(codes[first[a] : first[b]], return_inverse=True)
        held = np.zeros((len(union), b - a), np.float32)
        held[column, np.repeat(np.arange(b - a), np.diff(first[a : b + 1]))] = 1
        place = np.minimum(np.searchsorted(union, asked_codes), len(union) - 1)
        known = union[place] == asked_codes
        bound = np.bincount(owner[known], minlength=len(asked_size))
        opened = np.flatnonzero(bound * 100 >= asked_size * threshold)
        row_of = np.full(len(asked_size), -1)
        step = max(1, _CELLS // len(union))
        for at in range(0, len(opened), step):
            own = opened[at : at + step]
            row_of[:] = -1
            row_of[own] = np.arange(len(own))
            use = known & (row_of[owner] >= 0)
            rows = np.zeros((len(own), len(union)), np.float32)
            rows[row_of[owner[use]], place[use]] = 1
            both = np.rint(rows @ held).astype(np.int64)
            total = asked_size[own][:, None] + size[a:b][None, :] - both
            x, y = np.nonzero(both * 100 >= threshold * total)
            pairs = np.unique(np.stack([asked_roots[own[x]], roots[a + y]], axis=1), axis=0)
            for i, j in pairs[pairs[:, 0] != pairs[:, 1]].tolist():
                i_top, j_top = find(i), find(j)
                if i_top != j_top:
                    top[i_top] = j_top
                    links.append((i, j))
    return links


def similar_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: int = 75,
    log2_width: int = 28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space; a text of fewer
    than ``shingle_words`` words is one shingle. ``component_id`` is the smallest
    id reachable through links, the row's own if there is none. Null and empty
    texts have no shingles and no links. Rows with equal sets are linked,
    repeated rows among them; null ids stay null and give no component its id,
    unless it has no other. An empty table gives an empty table.
    """
    table = byte_table(WHITESPACE)
    spark = docs.sparkSession
    keyed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")
    )

    def codes_once(batch):
        for part in chunks(batch, "text"):
            codes, first = shingle_sets(part.column("text"), table, shingle_words)
            _, one = np.unique(_prints(codes, first), return_index=True)
            keep = np.zeros(len(first) - 1, bool)
            keep[one] = True
            yield codes[np.repeat(keep, np.diff(first))]

    ranks = spark.sparkContext.broadcast(build_sketch(keyed.select("text"), codes_once, log2_width, depth=1))

    def sets(batches):
        sketch = ranks.value
        seen: set[int] = set()
        for batch in batches:
            for part in chunks(batch, "text"):
                codes, first = shingle_sets(part.column("text"), table, shingle_words)
                size = np.diff(first)
                owner = np.repeat(np.arange(len(size)), size)
                rank = sketch.rank(codes)
                order = np.lexsort((codes, rank, owner))
                # the overlap that a set needs with one at least as small, and with one at least as large
                need = -(-threshold * size // 100)
                need_equal = -(-2 * threshold * size // (100 + threshold))
                unique = np.bincount(owner[rank == 0], minlength=len(size))
                rare = np.maximum(size - need + 1 - unique, 0)
                indexed = np.maximum(size - need_equal + 1 - unique, 0)
                prints = _prints(codes, first).view(np.int64)
                # equal sets of one task are written once
                for i in np.flatnonzero(rare):
                    if prints[i] in seen:
                        rare[i] = 0
                    seen.add(prints[i])
                kept = (rank[order] > 0) & (rare > 0)[owner]
                first_kept = np.concatenate([[0], np.cumsum(np.where(rare > 0, size - unique, 0))])
                weight = np.bincount(owner, rank, len(size)) * 1000 // np.maximum(size, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"),
                        part.column("doc"),
                        pa.array(size.astype(np.int64)),
                        pa.array(prints),
                        pa.array(weight.astype(np.int32)),
                        pa.array(rare.astype(np.int32)),
                        pa.array(indexed.astype(np.int32)),
                        _lists(pa.array(codes[order][kept].view(np.int64)), first_kept),
                    ],
                    names=["row", "doc", "size", "print", "weight", "rare", "indexed", "codes"],
                )

    all_sets = stored(keyed.mapInArrow(sets, _SETS_DDL), "shingle_sets")
    ranks.destroy()
    # equal sets are one node from here on, named by the first row that has the set; whole
    # sets stay where they are written and are only fetched for nodes that are compared
    body = F.struct("row", "size", "weight", "indexed", F.slice("codes", 1, F.col("rare")).alias("codes"))
    nodes = stored(
        all_sets.filter("codes is not null").groupBy("print").agg(F.min_by(body, "row").alias("s")).select("print", "s.*"),
        "shingle_nodes",
    ).withColumnRenamed("row", "node")
    whole = all_sets.filter("codes is not null").select(F.col("row").alias("node"), "size", "codes")
    entries = nodes.select("node", "size", "weight", "indexed", F.posexplode("codes").alias("place", "code")).select(
        "node", "size", "weight", "code", (F.col("place") < F.col("indexed")).alias("indexed")
    )

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs of nodes ``a`` and ``b`` whose sets are similar."""
        sides = [whole.select(*[F.col(c).alias(n) for c, n in zip(whole.columns, (x, f"size_{x}", f"codes_{x}"), strict=True)]) for x in "ab"]
        return pairs.join(sides[0], "a").join(sides[1], "b").filter(_similar(threshold)).select("a", "b")

    # an entry is one shingle of one node, so a count above one means different nodes
    hubs = (
        entries.groupBy("code")
        .agg(F.max(F.struct("weight", "node", "size")).alias("hub"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("code", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"))
    )
    near_hub = stored(
        entries.join(hubs, "code").filter("node <> hub").groupBy("node", "hub", "size", "hub_size").agg(F.count("*").alias("shared")),
        "shingle_hubs",
    )
    # sets of too different sizes cannot be similar
    alike = F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * threshold
    pairs = near_hub.filter(alike).select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = stored(compared(pairs), "shingle_links")
    roots = connected_components(links, "shingle_groups")

    # a document that is not linked yet joins the group of the original it shares most with
    nearest = near_hub.groupBy("node").agg(F.max(F.struct("shared", "hub"))["hub"].alias("hub"))
    nearest = nearest.join(roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root")), "hub", "left")
    grouped = (
        nodes.select("node", "size")
        .join(roots, "node", "left")
        .join(nearest.select("node", F.coalesce("hub_root", "hub").alias("near")), "node", "left")
        .select("node", "size", F.coalesce("root", "node").alias("root"), F.coalesce("root", "near", "node").alias("family"))
    )
    parts = grouped.groupBy("family").agg(F.ceil(F.sum("size") / GROUP_CODES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    grouped = stored(grouped.join(parts, "family").withColumn("part", part).drop("parts", "size"), "shingle_matrix")

    labelled = entries.join(grouped, "node")
    mixed_codes = labelled.groupBy("code").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x <> y")
    labelled = stored(labelled.join(mixed_codes.select("code"), "code", "left_semi"), "shingle_labels")
    group = ["family", "part"]
    matrix = (
        labelled.filter("indexed")
        .groupBy("code", *group)
        .agg(F.min("size").alias("least"), F.max("size").alias("most"), F.min("root").alias("x"), F.max("root").alias("y"))
    )
    asked = labelled.select("code", "node", "size", "root")
    reach = F.expr(f"(x <> root or y <> root) and least <= size and most * 100 >= size * {threshold}")
    open_to = stored(asked.join(matrix, "code").filter(reach).select("node", "size", asked["root"], *group).distinct(), "shingle_asked")
    shares = open_to.groupBy(*group).agg(F.ceil(F.sum("size") / ASKED_CODES).alias("shares"))
    asked = open_to.join(shares, group).withColumn("share", F.pmod(F.xxhash64("node"), F.col("shares")))
    asked = asked.select("node", "root", *group, "share").join(whole, "node")
    members = grouped.join(shares, group).join(whole, "node")
    members = members.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")

    def open_group(held: pa.Table, own: pa.Table) -> pa.Table:
        found = linked_groups(held, own, threshold) if held.num_rows and own.num_rows else []
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    # both sides come from one table; new names keep Spark from taking them for the same columns
    asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in asked.columns])
    keys = [*group, "share"]
    opened = members.groupBy(*keys).cogroup(asked.groupBy(*[f"asked_{k}" for k in keys])).applyInArrow(open_group, "a long, b long")
    linked = connected_components(links.union(opened), "shingle_components")

    named = nodes.select("node", "print")
    linked = linked.join(named, "node").join(named.select(F.col("node").alias("root"), F.col("print").alias("root_print")), "root")
    linked = linked.select("print", F.col("root_print").alias("root"))
    labelled_docs = all_sets.select("doc", "size", "print").join(linked, "print", "left")
    labelled_docs = labelled_docs.withColumn("root", F.coalesce("root", "print"))
    linked_docs = labelled_docs.filter("size > 0")
    smallest = linked_docs.groupBy("root").agg(F.min("doc").alias("component"), F.count("*").alias("n")).filter("n > 1")
    return labelled_docs.join(smallest.select("root", "component"), "root", "left").select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc")).alias("component_id"),
    )
