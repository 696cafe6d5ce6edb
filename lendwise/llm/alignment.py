"""How the tokens of two tokenizers correspond, and how often across a corpus.

Both tokenizers cut a text into runs of bytes.  Tokens are linked where their
runs overlap, and a text falls into groups between the points where tokens of
both end.  Links are counted for the whole corpus: a pair of ids counts once for
each document that links it.

Documents are packed into blocks, which keep which pairs each document holds.
Only a block's distinct pairs travel, as sorted and compressed runs, dealt to
parts.  A part merges its runs with a heap, so that equal pairs meet, and all
pairs of one id of the first tokenizer follow each other: their highest count is
known as soon as the next id comes.  Each run is answered with the counts of its
pairs, in its own order, and its block adds them up for every document.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm import words as w
from lendwise.llm.stretches import REMEMBERED, SPACE, Remembered, kept, stretches
from lendwise.llm.token_files import WRITTEN, stretch_ids
from lendwise.session import run_folder

#: Links of one block, and pairs that a part gets from all blocks, on average.
BLOCK_LINKS = 1 << 21
PART_PAIRS = 1 << 20

# A text is cut before a single space or line break and after one, and after ASCII letters.  No token of either kind spans such a point.
_ODD_SPACE = SPACE.replace(" ", "", 1).replace(r"\t-\r", r"\t\x0b-\r")
_STRETCH = re.compile(rf" ?[A-Za-z]+(?![A-Za-z\x80-\U0010ffff])|(?<![{SPACE}])\n(?![{SPACE}])|"
                      rf"[{SPACE}]*(?:[^{SPACE}]|[{_ODD_SPACE}][{SPACE}]*)+|[{SPACE}]+")
#: Marks the first link of a token, in the half of a packed link that holds its id.
_STARTS = np.uint64(1 << 31)
_BYTES = {written: byte for byte, written in WRITTEN.items()}
_BLOCK = "block long, docs array<long>, sizes binary, groups binary, pairs binary, held binary, entries binary, times binary, n_pairs long"
_RUN = "part long, block long, pairs binary, counts binary"
_ANSWER = "part long, block long, counts binary"
_RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def stretch_links(tokenizer_json: str, piece_model: bytes) -> Callable[[list[str]], list[bytes]]:
    """Gives the packed links of each stretch of a list; none if either tokenizer changes its bytes.

    A link has the first tokenizer's id in its upper half and the second's in
    its lower half.  The highest bit of each half marks the token's first link.
    """
    import sentencepiece
    from tokenizers import Tokenizer

    first = stretch_ids(tokenizer_json)
    vocabulary = {i: bytes(_BYTES.get(ord(c), ord(c)) for c in token)
                  for token, i in Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=False).items()}
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    pieces = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode() for i in range(second.get_piece_size())]
    line_break = second.encode("\n")[-1]

    def second_ids(new: list[str]) -> list[list[int]]:
        # A line break is never joined with what follows it; here it keeps the added space from the stretch.
        return [second.encode("\n" + stretch)[2:] for stretch in new]

    def lines(new: list[str]) -> list[list[int]]:
        """The same for stretches without line breaks, encoded as the lines of one text."""
        ids = second.encode("\n" + "\n".join(new))
        ends = [i for i, x in enumerate(ids) if x == line_break] + [len(ids)]
        return [ids[i + 1:j] for i, j in zip(ends, ends[1:])]

    def align(new: list[str], a: list[list[int]], b: list[list[int]]) -> list[bytes]:
        contents = [stretch.encode() for stretch in new]
        a_bytes, b_bytes = ([[of[i] for i in ids] for ids in x] for x, of in ((a, vocabulary), (b, pieces)))
        same = [b"".join(x) == content == b"".join(y) for x, y, content in zip(a_bytes, b_bytes, contents)]
        if not all(same):
            kept = iter(align(*([*compress(x, same)] for x in (new, a, b))) if any(same) else [])
            return [next(kept) if x else b"" for x in same]
        # Each byte where a token starts also starts a link, of the two tokens that cover it.
        kind = np.zeros(sum(map(len, contents)), np.uint8)
        for tokens, bit in ((a_bytes, 1), (b_bytes, 2)):
            sizes = np.array([*map(len, chain.from_iterable(tokens))])
            kind[np.cumsum(sizes) - sizes] |= bit
        at = np.flatnonzero(kind)
        links = np.zeros(len(at), np.uint64)
        for ids, bit, half in ((a, 1, 32), (b, 2, 0)):
            starts = (kind[at] & bit) > 0
            links |= (np.array([*chain.from_iterable(ids)], np.uint64)[np.cumsum(starts) - 1] | starts * _STARTS) << np.uint64(half)
        ends = (8 * np.searchsorted(at, np.cumsum([*map(len, contents)]))).tolist()
        packed = links.tobytes()
        return [packed[i:j] for i, j in zip([0, *ends], ends)]

    def run(new: list[str]) -> list[bytes]:
        if not new:
            return []
        joined = [] if any("\n" in stretch for stretch in new) else lines(new)
        return align(new, [*first(new)], joined if len(joined) == len(new) else second_ids(new))

    return run


@lru_cache(1)
def _digits(size: int) -> np.ndarray:
    """Each number's decimal digits, up to seven, as the lower bytes of an integer."""
    return np.frombuffer("".join([str(i).ljust(8, "\0") for i in range(size)]).encode(), "<u8")


def _text_alignment(text: str | None, known: Remembered) -> tuple[int, int, int, str, np.ndarray]:
    """Numbers of tokens of both kinds and of groups, the groups as ``a1,a2|b1;a3|b2,b3``, and the linked pairs of ids."""
    found = [x for part in stretches(" " + text, _STRETCH) for x in known.of(part)] if text else []
    if not found or not all(found):
        return 0, 0, 0, "", np.empty(0, np.uint64)
    links = np.frombuffer(b"".join(found), np.uint64)
    a, b = links >> np.uint64(32), links & np.uint64(0xFFFFFFFF)
    a_starts, b_starts = a >= _STARTS, b >= _STARTS
    groups = np.flatnonzero(a_starts & b_starts)  # a group starts where tokens of both do
    n_a, n_b = (np.add.reduceat(starts, groups, dtype=np.int64) for starts in (a_starts, b_starts))
    ends = np.cumsum(n_a + n_b)
    is_a = np.repeat(np.tile([True, False], len(groups)), np.stack([n_a, n_b], 1).ravel())
    ids, after = np.empty(len(is_a), np.int64), np.full(len(is_a), ord(","), np.uint64)
    ids[is_a], ids[~is_a] = a[a_starts] ^ _STARTS, b[b_starts] ^ _STARTS
    after[ends - n_b - 1], after[ends - 1] = ord("|"), ord(";")
    written = _digits(1 << max(16, int(ids.max()).bit_length()))[ids] | after << np.uint64(56)
    return (int(n_a.sum()), int(n_b.sum()), len(groups), written.astype("<u8").tobytes().translate(None, b"\0")[:-1].decode(),
            links & ~(_STARTS << np.uint64(32) | _STARTS))


def _blocks(tokenizer_json: str, piece_model: bytes, block_links: int):
    """Rows (id, text) packed into blocks."""
    def pack(block: int, ids: list, found: list) -> pa.RecordBatch:
        distinct = [np.unique(links, return_counts=True) for *_, links in found]
        pairs, entries = np.unique(np.concatenate([x for x, _ in distinct]), return_inverse=True)
        sizes = np.array([(a, b, n, len(links), len(x)) for (a, b, n, _, links), (x, _) in zip(found, distinct)], np.int64)
        groups = zstandard.compress("\n".join(x[3] for x in found).encode(), 3)
        columns = [block, ids, _packed(sizes), groups, _packed(pairs), _packed(np.bincount(entries, minlength=len(pairs))),
                   _packed(entries.astype(np.int32)), _packed(np.concatenate([n for _, n in distinct]).astype(np.int32)), len(pairs)]
        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 6, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _BLOCK.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept((tokenizer_json, piece_model), lambda: Remembered(
            stretch_links(tokenizer_json, piece_model), limit=REMEMBERED // 2))
        block, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                found.append(_text_alignment(text.as_py(), known))
                size += len(found[-1][-1]) + 50
                if size >= block_links:
                    yield pack(block, ids, found)
                    block, ids, found, size = block + 1, [], [], 0
        if ids:
            yield pack(block, ids, found)
    return run


def _part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The pairs of one id go to at most eight parts."""
    return (w.mixed((pairs >> np.uint64(32)) * np.uint64(8) + (pairs & np.uint64(7))) % np.uint64(parts)).astype(np.int64)


def _runs(parts: int):
    """A block's pairs, and the number of its documents that hold each, as one sorted run for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, held in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "held"))):
                pairs, held = _unpacked(pairs, "u8"), _unpacked(held, "i8")
                part = _part_of(pairs, parts)
                members = [(k, part == k) for k in np.unique(part).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in members], pa.int64()), pa.array([block] * len(members), pa.int64()),
                     *(pa.array([_packed(x[m]) for _, m in members], pa.binary()) for x in (pairs, held))],
                    [c.split()[0] for c in _RUN.split(", ")])
    return run


def _merged(part: pa.Table) -> pa.Table:
    """The corpus-wide counts of each run's pairs, and, as block -1, the highest count of each first id."""
    runs = [zip(_unpacked(pairs, "u8").tolist(), repeat(k), _unpacked(counts, "i8").tolist())
            for k, (pairs, counts) in enumerate(zip(part["pairs"].to_pylist(), part["counts"].to_pylist()))]
    answers, highest = [array("q") for _ in runs], array("q")
    for first, of_first in groupby(heapq.merge(*runs), lambda x: x[0] >> 32):
        most = 0
        for _, same in groupby(of_first, itemgetter(0)):
            same = list(same)
            total = sum(n for _, _, n in same)
            for _, k, _ in same:
                answers[k].append(total)
            most = max(most, total)
        highest.extend((first, most))
    blocks = [*part["block"].to_pylist(), -1]
    return pa.table({"part": pa.array([part["part"][0].as_py()] * len(blocks)), "block": pa.array(blocks),
                     "counts": pa.array([zstandard.compress(x.tobytes(), 1) for x in (*answers, highest)], pa.binary())})


def _highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.concatenate([np.empty(0, np.int64), *(_unpacked(x.as_py(), "i8") for x in batch.column(0))]).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["id", "n"])


def _added_up(parts: int, highest: np.ndarray):
    """A block's documents with what the counts of their pairs come to."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        found = {c: blocks[c][0].as_py() for c in ("docs", "sizes", "groups", "pairs", "entries", "times")}
        pairs, entries, times = _unpacked(found["pairs"], "u8"), _unpacked(found["entries"], "i4"), _unpacked(found["times"], "i4")
        counts, part = np.zeros(len(pairs), np.int64), _part_of(pairs, parts)
        for k, values in zip(answers["part"].to_pylist(), answers["counts"].to_pylist()):
            counts[part == k] = _unpacked(values, "i8")
        best = counts == highest[(pairs >> np.uint64(32)).astype(np.int64)] if len(pairs) else np.zeros(0, bool)
        n_a, n_b, n_groups, n_links, n_entries = _unpacked(found["sizes"], "i8").reshape(-1, 5).T
        ends = np.concatenate([[0], np.cumsum(n_entries)])
        summed = [np.concatenate([[0], np.cumsum(x[entries] * times.astype(np.int64))]) for x in (best, counts)]
        n_best, count_sum = (x[ends[1:]] - x[ends[:-1]] for x in summed)
        groups = zstandard.decompress(found["groups"]).decode().split("\n")
        return pa.table([pa.array(found["docs"], pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_links, n_best, count_sum)),
                         pa.array(groups, pa.string())], _RESULT)
    return run


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """A byte-level BPE file and a piece model (default: in TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(
            os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 block_links: int = BLOCK_LINKS, part_pairs: int = PART_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text, one row per row of ``docs``.

    The first tokenizer is byte-level BPE without a prefix space, the second a
    piece model with byte fallback that adds one; the first gets the text with a
    space ahead.  Neither may have tokens that join a letter (A-Z, a-z) or a
    line break with what follows, as usual for such models.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent one of its first id in the corpus), count_sum (the
    sum of all links' counts) and groups (ids, as ``a1,a2|b1;a3|b2,b3``).

    A null or empty text has no tokens; nor has one that either tokenizer
    changes, such as a text with U+2581.  Repeated rows stay repeated and count
    again; other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "alignment")

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _blocks(tokenizer_json, piece_model, block_links), _BLOCK), "blocks")
    parts = 1 + (blocks.agg(F.sum("n_pairs")).first()[0] or 0) // part_pairs
    answers = stored(blocks.select("block", "pairs", "held").mapInArrow(_runs(parts), _RUN).groupBy("part").applyInArrow(
        _merged, _ANSWER), "counts")
    # One row for each id of the first tokenizer at most.
    rows = answers.where("block < 0").select("counts").mapInArrow(_highest, "id long, n long").groupBy("id").agg(
        F.max("n").alias("n")).collect()
    highest = np.zeros(1 + max((r["id"] for r in rows), default=0), np.int64)
    for r in rows:
        highest[r["id"]] = r["n"]
    return blocks.drop("held", "n_pairs").groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(
        _added_up(parts, highest), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
