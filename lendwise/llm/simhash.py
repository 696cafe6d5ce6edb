"""Near duplicates by the distance between 64-bit fingerprints of documents.

Two fingerprints that differ in few bits agree in most blocks of bits, so
distinct fingerprints are first grouped by every pair of agreeing blocks.  In a
group, sorted fingerprints are a binary trie: all pairs of nodes of one depth
go down together, gathering differing bits, and a pair ends where it has more
than the limit allows.  Only links that join fingerprints not joined before
leave a task, so a dense group gives no more links than members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import one_row_each
from lendwise.llm.components import smallest_reachable

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
#: Fingerprints of one group that are compared in one task; larger groups are compared piece by piece.
GROUP_PART = 4000
_PAIRS = 1 << 20  # node pairs that go down together


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words.

    A-Z count as lower case, and repeated shingles count again.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    last = max(len(words) - shingle, 0)
    starts = [0, *ends[:last].tolist()]
    closes = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, closes)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row (doc_id, content, bits) per row of ``docs``: a hash of its text, and the fingerprint as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "content", "bits"])

    return docs.select(F.col(id_col).cast("long"), _content(text_col), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        run, "doc_id long, content long, bits long")


def _content(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


class _Joined:
    """Which members of a list are joined, by the smallest index."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, of: np.ndarray) -> np.ndarray:
        found = self.parent[of]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root(a), self.root(b)
            apart = a != b
            a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(self.parent, b, a)


def trie_links(groups: np.ndarray, bits: np.ndarray, limit: int) -> np.ndarray:
    """For each fingerprint the index of one it is linked with, directly or by others of its group.

    Rows are distinct and sorted by group, then ``bits`` (unsigned).
    """
    joined, ones = _Joined(len(bits)), {}
    first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    last = np.append(first[1:], len(bits))
    # A node is a range of rows that agree in all bits above ``depth``; a pair is two nodes and their distance so far.
    stack = [(0, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(bits[x] ^ bits[y]) <= limit
        joined.join(x[near], y[near])
        a, a_end, b, b_end, far = pairs[:, ~leaves]
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum(bits >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)])
        count = ones[depth]
        a_mid, b_mid = a_end - count[a_end] + count[a], b_end - count[b_end] + count[b]
        same = (a == b) & (a_end == b_end)
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, far]), np.stack([a_mid, a_end, b_mid, b_end, far]),
            np.stack([a, a_mid, b_mid, b_end, far + 1]),
            np.stack([a_mid, a_end, b, b_mid, far + 1])[:, ~same]], axis=1)
        a, a_end, b, b_end, far = below
        alone = (a == b) & (a_end == b_end) & (a_end - a == 1)
        stack.append((depth + 1, below[:, (a < a_end) & (b < b_end) & (far <= limit) & ~alone]))
    return joined.root(np.arange(len(bits)))


def _link_groups(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            groups = np.cumsum(np.any(rows[:3, 1:] != rows[:3, :-1], axis=0))
            groups = np.concatenate([[0], groups]) if rows.shape[1] else groups
            order = np.lexsort((rows[3].view(np.uint64), groups))
            to = order[trie_links(groups[order], rows[3].view(np.uint64)[order], limit)]
            nodes, others = rows[4][order], rows[4][to]
            found = nodes != others
            return pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(others[found])], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            # The batch's last group may go on in the next batch.
            starts = np.flatnonzero(np.any(rows[:3, 1:] != rows[:3, :-1], axis=0)) + 1
            joins = held and np.array_equal(held[-1][:3, -1], rows[:3, 0])
            if held and not joins:
                yield links(np.concatenate(held, axis=1))
                held = []
            if len(starts):
                yield links(np.concatenate([*held, rows[:, :starts[-1]]], axis=1))
                held = []
                rows = rows[:, starts[-1]:]
            held.append(rows)
        if held:
            yield links(np.concatenate(held, axis=1))
    return run


def near_links(marks: DataFrame, max_distance: int = MAX_DISTANCE, group_part: int = GROUP_PART) -> DataFrame:
    """Links (a, b) that connect all ``node`` whose ``bits`` differ in at most ``max_distance`` bits.

    ``marks`` has one row per distinct fingerprint.  Of ``max_distance`` + 2
    blocks, two agree in any such pair.
    """
    blocks = max_distance + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair) for pair in combinations(range(blocks), 2)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.struct(F.lit(k).cast("long").alias("blocks"), F.col("bits").bitwiseAND(F.lit(signed(m)).cast("long")).alias("key"))
                     for k, m in enumerate(masks)])
    keyed = marks.select("node", "bits", F.explode(keys).alias("k")).select("k.*", "bits", "node")
    sizes = keyed.groupBy("blocks", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Members of a large group are dealt to parts, and every two parts meet in a task of their own.
    parts = F.ceil(F.col("n") / group_part).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    dealt = keyed.join(sizes, ["blocks", "key"]).withColumn("parts", parts).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    return dealt.select("blocks", "key", cell.cast("long").alias("cell"), "bits", "node").repartition(
        "blocks", "key", "cell").sortWithinPartitions("blocks", "key", "cell").mapInArrow(_link_groups(max_distance), "a long, b long")


def _members(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int) -> DataFrame:
    """Rows of ``fingerprints`` with their component's smallest fingerprint, ``component``, and smallest id."""
    found = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    # Fingerprints are linked, not ids, since unlike texts may share an id.
    marks = found.groupBy("bits").agg(F.min("doc_id").alias("least")).withColumn("node", F.col("bits")).checkpoint()
    nodes = smallest_reachable(near_links(marks, max_distance))
    named = marks.join(nodes, "node", "left").select(
        F.col("bits").alias("_bits"), "least", F.coalesce("component", "node").alias("component"))
    owners = named.groupBy(F.col("component").alias("_component")).agg(F.min("least").alias("component_id"))
    named = named.join(owners, named["component"] == owners["_component"]).select("_bits", "component", "component_id")
    return found.join(named, found["bits"] == named["_bits"]).drop("_bits")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row (doc_id, bits, component_id) per row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints.  A null text has no words and the fingerprint 0, which is
    linked like any other.  A null id is never a ``component_id`` unless all
    ids of the component are null.  Other columns are ignored.
    """
    return _members(docs, id_col, text_col, shingle, max_distance).select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                            max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each component: a row with the smallest id."""
    kept = _members(docs, id_col, text_col, shingle, max_distance).where("doc_id <=> component_id").groupBy("component").agg(
        F.min(F.struct("doc_id", "content")).alias("row")).select(F.concat_ws(":", "row.doc_id", "row.content"))
    return one_row_each(docs, F.concat_ws(":", F.col(id_col).cast("long"), _content(text_col)), kept)
