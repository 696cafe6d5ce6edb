"""Byte-level BPE: documents to token ids by a file of merge ranks, and back.

A text is split by a pattern, and each match is merged on its own.  A segment
tree over the match's byte positions holds the rank of the pair that starts at
each position.  Its root is the lowest rank, found again at its leftmost place
on the way down; a merge changes the pairs of the two live neighbours only, so
each step takes logarithmic time however long the match is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stretches import is_word, kept_encoder, packed_ids

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_NO_PAIR = 1 << 62


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Ranks by token of a file with one base64 token and its rank per line (default: in TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    pairs = [rank_of(piece[i:i + 2], _NO_PAIR) for i in range(n - 1)]
    size = 1 << (n - 2).bit_length()
    tree = level = pairs + [_NO_PAIR] * (size - n + 1)
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        tree = level + tree
    tree.insert(0, _NO_PAIR)  # the root is number 1, the leaves follow from number ``size``

    after = list(range(1, n + 1))  # start of the next live token
    before = list(range(-1, n))
    while tree[1] < _NO_PAIR:
        at, least = 1, tree[1]
        while at < size:
            at *= 2
            if tree[at] != least:
                at += 1
        left = at - size
        gone = after[left]
        right = after[left] = after[gone]
        before[right] = left
        changed = [(left, rank_of(piece[left:after[right]], _NO_PAIR)), (gone, _NO_PAIR)] if right < n else [(left, _NO_PAIR)]
        if left:
            changed.append((before[left], rank_of(piece[before[left]:right], _NO_PAIR)))
        for at, rank in changed:
            at += size
            while tree[at] != rank:
                tree[at] = rank
                if at == 1:
                    break
                beside = tree[at ^ 1]
                if beside < rank:
                    rank = beside
                at >>= 1
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


def stretch_ids(ranks: dict[bytes, int], pattern: str = PATTERN) -> Callable[[list[str]], Iterator[list[int]]]:
    """Gives the token ids of each stretch of a list."""
    split = regex.compile(pattern).findall

    def ids(stretch: str) -> list[int]:
        if is_word(stretch):
            return merge(stretch.encode(), ranks)
        return [i for piece in split(stretch) for i in merge(piece.encode(), ranks)]

    return lambda new: map(ids, new)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, ids) per row of ``docs``; ``ids`` packs little-endian unsigned 32-bit integers.

    Special tokens have no meaning: their strings are ordinary text.  A null
    or empty text has no ids, repeated rows stay repeated, other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed_ids(batches, kept_encoder(ranks, lambda: stretch_ids(ranks)))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``content``, the bytes that the packed ``ids`` stand for; null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in ranks.items()}

        def content(ids: bytes | None) -> bytes | None:
            return None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))

        for batch in batches:
            found = pa.array([content(ids.as_py()) for ids in batch.column("ids")], pa.binary())
            yield batch.append_column("content", found)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, content binary")
