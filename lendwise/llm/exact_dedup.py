"""Exact duplicates, decided on full texts held in compressed radix tries.

Texts are dealt to partitions by length and content hash, so equal texts meet.
Each partition inserts its texts into Patricia tries whose terminal nodes hold
the smallest document id seen.  Every task first does the same with its own
input, so that a text copied a million times crosses the network only once per
batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import SPACE, one_row_each

#: Bytes of memory that one trie may take before it hands over its largest subtree.
TRIE_BYTES = 64 << 20
#: Memory of a node besides the text of its label: the objects, and its place among its parent's children.
NODE_BYTES = 200


_LEAF: dict[int, _Node] = {}  # shared by all nodes without children, and never changed


class _Node:
    __slots__ = ("label", "children", "owner", "count")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.count = label, _LEAF, None, 0


def _shared(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of ``a`` and ``b[start:]``, by halving."""
    low, high = 0, min(len(a), len(b) - start)
    if a[:high] == b[start:start + high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[start + low:start + middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """Byte strings with the smallest owner and the number of rows of each."""

    def __init__(self) -> None:
        self.root, self.held = _Node(b""), 0

    def insert(self, key: bytes, owner: int | None, count: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = _Node(key[at:])
                if node.children is _LEAF:
                    node.children = {}
                node.children[key[at]] = child
                self.held += len(child.label) + NODE_BYTES
                at = len(key)
            else:
                same = _shared(child.label, key, at)
                if same < len(child.label):  # the edge splits where the texts part
                    upper = node.children[key[at]] = _Node(child.label[:same])
                    child.label = child.label[same:]
                    upper.children = {child.label[0]: child}
                    self.held += NODE_BYTES
                    child = upper
                at += same
            node = child
        node.count += count
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def take(self, node: _Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, int | None, int]]:
        """Yields the entries below ``node`` (default: all) in byte order."""
        stack = [(node or self.root, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.count:
                yield text, node.owner, node.count
            stack += [(node.children[b], text) for b in sorted(node.children, reverse=True)]

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Yields and forgets the entries of the root's largest subtree."""
        def size(node: _Node) -> int:
            total, stack = 0, [node]
            while stack:
                node = stack.pop()
                total += len(node.label) + NODE_BYTES
                stack += node.children.values()
            return total

        sizes = {b: size(child) for b, child in self.root.children.items()}
        largest = max(sizes, key=sizes.get)
        self.held -= sizes[largest]
        yield from self.take(self.root.children.pop(largest))


def _owners(limit: int):
    """Rows (text, owner, n) combined by text; a text can appear again after its subtree was handed over."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie()

        def rows(entries) -> Iterator[pa.RecordBatch]:
            texts, owners, counts, size = [], [], [], 0
            for text, owner, count in entries:
                texts.append(text), owners.append(owner), counts.append(count)
                size += len(text)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(owners, pa.int64()),
                                                      pa.array(counts, pa.int64())], ["content", "owner", "n"])
                    texts, owners, counts, size = [], [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(owners, pa.int64()),
                                              pa.array(counts, pa.int64())], ["content", "owner", "n"])

        for batch in batches:
            for text, owner, count in zip(batch.column(0), batch.column(1), batch.column(2)):
                trie.insert(text.as_py(), owner.as_py(), count.as_py())
                if trie.held > limit:
                    yield from rows(trie.spill())
        yield from rows(trie.take())
    return run


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id with the same text.  Of rows that also
    share the id, all count as kept; a null id is never the one that stays
    unless its group has no other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    combine = "content binary, owner long, n long"
    local = texts.select(F.col("text").cast("binary"), "doc_id", F.lit(1).cast("long")).mapInArrow(_owners(trie_bytes // 4), combine)
    dealt = local.repartition(F.length("content"), F.xxhash64("content"))
    owners = dealt.mapInArrow(_owners(trie_bytes), combine).groupBy(F.sha2("content", 256).alias("_sha")).agg(
        F.min("owner").alias("keep_id"), F.sum("n").alias("group_size"))
    members = texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    return members.join(owners, members["text_sha256"] == owners["_sha"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: a row with the smallest id."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.concat_ws(":", "doc_id", "text_sha256"))
    sha = F.sha2(normalised(F.col(text_col)).cast("binary"), 256)
    return one_row_each(docs, F.concat_ws(":", F.col(id_col).cast("long"), sha), kept)
