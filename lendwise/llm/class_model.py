"""A class-based bigram language model, trained and applied on the whole corpus.

The chance of a word is the chance of its class after the class before it,
times the word's share of its class.  Exchange clustering finds the classes of
all training words: in each sweep, half of the words move to the class under
which the neighbours they have in the corpus are most likely.  Words that move
together can spoil each other's places; where the corpus gets less likely, they
go back and the sweeps end.

Documents are first packed into blocks.  A block has its own list of distinct
words, and its texts as numbers in that list.  The vocabulary is dealt to parts
by hash, and there are more parts the more words the blocks list.  Blocks send
each part the neighbours of its words, and each part sends every block the new
classes of the words it lists.  So no task, nor the driver, ever holds the
corpus's vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm import words as w
from lendwise.session import run_folder

CLASSES = 32
SWEEPS = 4
#: Words that one part of the vocabulary gets from all blocks together, on average.
PART_WORDS = 1 << 18
BLOCK_BYTES = 1 << 24
BLOCKS_A_TASK = 4
_END = np.uint64(1)  # the token that ends each text
_BLOCK = "block long, docs array<long>, held array<boolean>, sizes array<long>, tokens binary, words binary, counts binary, n_words long"
_PLACED = "part long, block long, classes binary, totals binary, own binary"
_NEAR = "part long, block long, words binary, widths binary, slots binary, counts binary, follow array<long>"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(block: int, ids: list, held: list, sizes: list, hashes: list) -> pa.RecordBatch:
    held_out, size = np.concatenate(held), np.concatenate(sizes)
    distinct, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.bincount(tokens[np.repeat(~held_out, size)], minlength=len(distinct))
    columns = [[block], [pa.concat_arrays(ids).to_pylist()], [held_out], [size], [zstandard.compress(tokens.astype("<i4").tobytes(), 1)],
               [distinct.tobytes()], [counts.astype(np.int64).tobytes()], [len(distinct)]]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(),
             pa.binary(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _BLOCK.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, held out, text) packed into blocks."""
    block = TaskContext.get().partitionId() << 32
    ids, held, sizes, hashes, size = [], [], [], [], 0
    for batch in batches:
        for row, end, data, offsets in w.chunks(batch.column(2)):
            found = w.split_words(w.LOWER[data], offsets)
            ids.append(batch.column(0).slice(row, end - row))
            held.append(batch.column(1).slice(row, end - row).to_numpy(zero_copy_only=False).astype(bool))
            sizes.append(np.diff(found.first) + 1)
            hashes.append(np.insert(found.hashes(), found.first[1:], _END))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield _pack(block, ids, held, sizes, hashes)
                ids, held, sizes, hashes, size, block = [], [], [], [], 0, block + 1
    if ids:
        yield _pack(block, ids, held, sizes, hashes)


def _by_part(words: np.ndarray, parts: int) -> tuple[list[int], list[np.ndarray]]:
    """The parts that a block's words belong to, and the numbers of the words in each."""
    part = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(part[order])) + 1)
    return [int(part[m[0]]) for m in members], members


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _answer(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Values for the words of all blocks in ``table``, cut into one row a block again."""
    ends = np.cumsum([len(x) // 8 for x in table["words"].to_pylist()])[:-1]
    cut = {name: pa.array([x.tobytes() for x in np.split(values, ends)], pa.binary()) for name, values in columns.items()}
    none = pa.nulls(len(table), pa.binary())
    return pa.table({"part": table["part"], "block": table["block"]} | {c: cut.get(c, none) for c in ("classes", "totals", "own")})


def _deal_words(parts: int):
    """A block's words and their counts, one row for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "counts"))):
                words, counts = np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64)
                part, members = _by_part(words, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array([block] * len(part)), pa.array([words[m].tobytes() for m in members]),
                     pa.array([counts[m].tobytes() for m in members])], ["part", "block", "words", "counts"])
    return run


def _first_classes(n: int):
    """Totals of a part's words over all blocks, and a first class for each; a word is its first block's ``own``."""
    def run(table: pa.Table) -> pa.Table:
        words, first, row = np.unique(_joined(table, "words", "u8"), return_index=True, return_inverse=True)
        totals = np.bincount(row, _joined(table, "counts", "i8"), len(words)).astype(np.int64)
        of = np.empty(len(words), np.uint16)
        of[np.argsort(-totals, kind="stable")] = np.arange(len(words)) % n
        own = np.zeros(len(row), bool)
        own[first] = totals > 0
        return _answer(table, classes=np.where(totals > 0, of, n).astype(np.uint16)[row], totals=totals[row], own=own)
    return run


def _gather(placed: pa.Table, words: np.ndarray, parts: int, column: str, kind: str) -> np.ndarray:
    """What the parts say about each of a block's words."""
    found, members = np.zeros(len(words), kind), dict(zip(*_by_part(words, parts)))
    for part, values in zip(placed["part"].to_pylist(), placed[column].to_pylist()):
        if values is not None:
            found[members[part]] = np.frombuffer(values, kind)
    return found


def _end(words: np.ndarray, of: np.ndarray) -> int:
    return int(of[np.searchsorted(words, _END)])


def _neighbours(parts: int, n: int, half: int | None):
    """How often each class stands before (slots 0 to n - 1) and after the words of every other part.

    One more row, of part -1, counts which class follows which, and then, when
    no words are to move, the block's own words in each class.
    """
    def run(blocks: pa.Table, placed: pa.Table) -> pa.Table:
        rows = []
        for block, held, sizes, tokens, words in zip(*(blocks[c] for c in ("block", "held", "sizes", "tokens", "words"))):
            words, tokens = np.frombuffer(words.as_py(), np.uint64), np.frombuffer(zstandard.decompress(tokens.as_py()), "<i4")
            of = _gather(placed, words, parts, "classes", "u2").astype(np.int64)
            own = _gather(placed, words, parts, "own", "?") if half is None else np.zeros(len(words), bool)
            tokens = tokens[np.repeat(~held.values.to_numpy(zero_copy_only=False).astype(bool), sizes.values.to_numpy())]
            here, end = of[tokens], [_end(words, of)] * min(len(tokens), 1)
            before, after = np.concatenate([end, here[:-1]]).astype(np.int64), np.concatenate([here[1:], end]).astype(np.int64)
            follow = np.concatenate([np.bincount(before * n + here, minlength=n * n), np.bincount(of[own], minlength=n)])
            rows.append((-1, block.as_py(), None, None, None, None, follow))
            moving = [(part, members) for part, members in zip(*_by_part(words, parts)) if part % 2 == half]
            if not moving:
                continue
            order = np.concatenate([members for _, members in moving])
            number = np.full(len(words), -1)
            number[order] = np.arange(len(order)) * 2 * n
            at = number[tokens]
            moves = at >= 0
            near = np.bincount(np.concatenate([at[moves] + before[moves], at[moves] + n + after[moves]]), minlength=len(order) * 2 * n)
            found = np.flatnonzero(near)
            widths, slots, counts = np.bincount(found // (2 * n), minlength=len(order)), found % (2 * n), near[found]
            ends, start = np.concatenate([[0], np.cumsum(widths)]), 0
            for part, members in moving:
                stop = start + len(members)
                cut = slice(ends[start], ends[stop])
                rows.append((part, block.as_py(), words[members].tobytes(), widths[start:stop].astype("u2").tobytes(),
                             slots[cut].astype("u2").tobytes(), counts[cut].astype("i4").tobytes(), None))
                start = stop
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.list_(pa.int64())]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in _NEAR.split(", ")])
    return run


def likelihood(follow: np.ndarray) -> float:
    """Log likelihood of the training text, up to a part that no choice of classes changes."""
    total = lambda n: float((n * np.log(np.maximum(n, 1))).sum())
    return total(follow) - total(follow.sum(axis=0)) - total(follow.sum(axis=1))


def _best_class(follow: np.ndarray):
    """Moves the words of a part to the class that makes their neighbours most likely."""
    def run(table: pa.Table) -> pa.Table:
        n = len(follow)
        words, row = np.unique(_joined(table, "words", "u8"), return_inverse=True)
        slots = np.repeat(row, _joined(table, "widths", "u2")) * 2 * n + _joined(table, "slots", "u2")
        near = np.bincount(slots, _joined(table, "counts", "i4"), len(words) * 2 * n).reshape(-1, 2 * n)
        chance, size = np.log(follow + 0.5), np.log(follow.sum(axis=0) + 0.5 * n)
        fit = near[:, :n] @ chance + near[:, n:] @ chance.T - near.sum(axis=1)[:, None] * size
        best = np.where(near.any(axis=1), fit.argmax(axis=1), n).astype(np.uint16)
        return _answer(table, classes=best[row])
    return run


def _scores(parts: int, follow: np.ndarray, types: np.ndarray):
    """Scores a block's texts; a word that training lacks may come from any class, which keeps room for one such word."""
    def run(blocks: pa.Table, placed: pa.Table) -> pa.Table:
        trained, size = int(follow.sum()), follow.sum(axis=0)
        room = size + types + 1
        step = np.vstack([follow, size]) + 0.5
        step /= step.sum(axis=1, keepdims=True)
        step = np.log10(np.column_stack([step, step @ (1 / room)]))
        found = []
        for docs, held, sizes, tokens, words in zip(*(blocks[c] for c in ("docs", "held", "sizes", "tokens", "words"))):
            words, tokens = np.frombuffer(words.as_py(), np.uint64), np.frombuffer(zstandard.decompress(tokens.as_py()), "<i4")
            of = _gather(placed, words, parts, "classes", "u2").astype(np.int64)
            total = _gather(placed, words, parts, "totals", "i8")
            share = np.log10((total + 1) / np.append(room, 1)[of])
            base = np.log10((total + 1) / (trained + types.sum() + 1))
            here, n = of[tokens], sizes.values.to_numpy()
            starts = np.cumsum(n) - n
            before = np.concatenate([[0], here[:-1]])
            before[starts] = _end(words, of)
            summed = [np.add.reduceat(x, starts) for x in (
                (total > 0)[tokens].astype(np.int64), base[tokens], share[tokens] + step[before, here])]
            found.append(pa.table(
                [docs.values, held.values, pa.array(n), pa.array(summed[0]), pa.array(np.full(len(n), trained)),
                 pa.array(summed[1]), pa.array(summed[2])], [c.split()[0] for c in _SCORED.split(", ")]))
        return pa.concat_tables(found)
    return run


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    classes: int = CLASSES, sweeps: int = SWEEPS, part_words: int = PART_WORDS) -> DataFrame:
    """Log10 probability of every text under the model of all texts that are not ``held_out``.

    Columns: doc_id, held_out, n_tokens (words, and one end), n_known (tokens
    seen in training), train_tokens, base_score (single words, add-one
    smoothed) and score (the class model).  Words that training lacks count as
    one unknown word.  A null text is empty, a null ``held_out`` is false,
    repeated rows stay repeated, other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "class-model")

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(docs.select(F.col(id_col).cast("long"), F.coalesce(held_out, F.lit(False)), F.coalesce(
        F.col(text_col), F.lit(""))).mapInArrow(_blocks, _BLOCK), "blocks")
    parts = 2 * (1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // (2 * part_words))
    known = stored(blocks.select("block", "words", "counts").mapInArrow(
        _deal_words(parts), "part long, block long, words binary, counts binary").groupBy("part").applyInArrow(
        _first_classes(classes), _PLACED), "words")
    # Blocks stay where they are from here on; only what is said about their words moves.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_A_TASK)
    texts = blocks.drop("counts", "n_words").repartition(tasks, "block").persist(StorageLevel.DISK_ONLY)
    latest = [known.where(F.col("part") % 2 == half).select("part", "block", "classes") for half in (0, 1)]
    before, best, sweep = latest, -np.inf, 0
    while True:
        half = sweep % 2 if sweep < sweeps else None
        placed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            *latest, *[known.drop("classes")] * (half is None)])
        near = texts.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(
            _neighbours(parts, classes, half), _NEAR).persist(StorageLevel.DISK_ONLY)
        summed = np.zeros(classes * (classes + 1))
        for row in near.where("part < 0").select(F.posexplode("follow")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            summed[row["pos"]] = row["n"]
        follow, types = summed[:classes * classes].reshape(classes, classes), summed[classes * classes:]
        if likelihood(follow) < best:
            near.unpersist()
            latest, sweep = before, sweeps
            continue
        if half is None:
            near.unpersist()
            break
        best, before = likelihood(follow), list(latest)
        # Three folders take turns: the classes of the last two sweeps are still needed.
        latest[half] = stored(near.where("part >= 0").groupBy("part").applyInArrow(
            _best_class(follow), _PLACED), f"sweep-{sweep % 3}").select("part", "block", "classes")
        near.unpersist()
        sweep += 1
    scores = stored(texts.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(
        _scores(parts, follow, types), _SCORED), "scores")
    texts.unpersist()
    return scores
