"""Removing passages that appeared earlier in the corpus.

A window of ``size`` words that occurs again later is dropped there.  Few
windows do, so a count-min sketch goes first: every task counts passages in a
sketch of its own, the merged sketch overestimates each count, and only
windows that may be repeated are then grouped exactly.

What is counted are not the windows but their marks: of the hashes of all
shorter runs inside a window, the smallest.  Equal windows have equal marks at
different places, and a mark serves many neighbouring windows, which keeps the
sketch small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm import words as w

#: Cells of each of the sketch's two rows, as a power of two.  A cell has two bits.
SKETCH_POWER = 26
_ROWS = 2
_SLICE = 1 << 16  # cells per slice: the unit in which sketches are merged
_LAST = (1 << 63) - 1


def _slide(values: np.ndarray, n: int, least: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``n`` consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = least(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values


def _windows(found: w.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and mark of every window, and the marks as often as they occur in the texts."""
    hashes = found.hashes()
    begin, whole = found.windows(hashes, size)
    if not len(begin):
        none = np.empty(0, np.uint64)
        return begin, whole, none, none
    short = size // 2
    runs = np.full(len(hashes), ~np.uint64(0))
    at, values = found.windows(hashes, short)
    runs[at] = values
    held = size - short + 1
    marks = _slide(runs, held, np.minimum)[begin]
    # A run is a mark if it equals the mark of some window around it: the largest of those marks.
    spread = np.zeros(len(hashes) + held, np.uint64)
    spread[begin + held - 1] = marks
    around = _slide(spread, held, np.maximum)[:len(hashes)]
    return begin, whole, marks, runs[at][runs[at] == around[at]]


def _cells(marks: np.ndarray, power: int) -> list[np.ndarray]:
    """The cell of each mark in every row of the sketch, numbered through all rows."""
    mask = np.uint64((1 << power) - 1)
    return [((marks >> np.uint64(row * 32)) & mask).astype(np.int64) + (row << power) for row in range(_ROWS)]


def _bits(cells: np.ndarray, total: int) -> np.ndarray:
    flags = np.zeros(total, bool)
    flags[cells] = True
    return np.packbits(flags, bitorder="little")


class Sketch:
    """Counts that stop at two: one bit for "seen", one for "seen again", per cell."""

    def __init__(self, power: int):
        self.power = power
        self.once, self.again = (np.zeros((_ROWS << power) // 8, np.uint8) for _ in range(2))

    def add(self, marks: np.ndarray) -> None:
        for cells in _cells(marks, self.power):
            cells = np.sort(cells)
            repeated = cells[1:][cells[1:] == cells[:-1]]
            cells = cells[np.flatnonzero(np.diff(cells, prepend=-1))]
            bit = np.left_shift(1, cells & 7).astype(np.uint8)
            seen = cells[(self.once[cells >> 3] & bit) != 0]
            for bits, found in ((self.again, repeated), (self.again, seen), (self.once, cells)):
                np.bitwise_or.at(bits, found >> 3, np.left_shift(1, found & 7).astype(np.uint8))

    def repeated(self, marks: np.ndarray) -> np.ndarray:
        """False where a mark certainly occurs once."""
        held = np.ones(len(marks), bool)
        for cells in _cells(marks, self.power):
            held &= (self.again[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return held


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for number, once, again in zip(*(c.to_pylist() for c in batch.columns)):
            once, again = np.frombuffer(once, np.uint8), np.frombuffer(again, np.uint8)
            if number in merged:
                seen, twice = merged[number]
                once, again = seen | once, twice | again | (seen & once)
            merged[number] = once, again
    yield _slices(merged)


def _slices(parts: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(parts), pa.int32()), *(pa.array([x[k].tobytes() for x in parts.values()], pa.binary()) for k in (0, 1))],
        ["slice", "once", "again"])


def count_marks(texts: DataFrame, size: int, power: int) -> Sketch:
    """The merged sketch of all texts.  Its size is set by ``power``, not by the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(power)
        for batch in batches:
            for _, _, data, offsets in w.chunks(batch.column(0)):
                sketch.add(_windows(w.split_words(data, offsets), size)[3])
        once, again = sketch.once.reshape(-1, _SLICE // 8), sketch.again.reshape(-1, _SLICE // 8)
        used = np.flatnonzero(once.any(axis=1)).tolist()
        for at in range(0, len(used), 256):
            yield _slices({k: (once[k], again[k]) for k in used[at:at + 256]})

    columns = "slice int, once binary, again binary"
    merged = texts.mapInArrow(run, columns).repartition("slice").mapInArrow(_merge, columns)
    sketch = Sketch(power)
    for row in merged.collect():
        at = slice(row["slice"] * _SLICE // 8, (row["slice"] + 1) * _SLICE // 8)
        sketch.once[at], sketch.again[at] = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["again"], np.uint8)
    return sketch


def _covered(begin: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that starts at one of ``begin``."""
    edges = np.zeros(n + 1, np.int64)
    edges[begin] += 1
    np.add.at(edges, begin + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _first_owners(texts: DataFrame, size: int, sketch) -> DataFrame:
    """Per document the hashes of those possibly repeated windows that no earlier document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in w.chunks(batch.column(1)):
                found = w.split_words(data, offsets)
                begin, whole, marks, _ = _windows(found, size)
                held = sketch.value.repeated(marks)
                ids = batch.column(0).to_numpy()[row:end]
                ids = ids[np.searchsorted(found.first, begin[held], "right") - 1]
                order = np.lexsort((ids, whole[held]))
                hashes = whole[held].view(np.int64)[order]
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(ids[order][first])], ["window", "doc"])

    return texts.mapInArrow(run, "window long, doc long").groupBy("window").agg(F.min("doc").alias("_owner")).groupBy(
        "_owner").agg(F.collect_list("window").alias("_owned"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20,
                             sketch_power: int = SKETCH_POWER) -> DataFrame:
    """One row (doc_id, n_words, n_removed, text) per row of ``docs``; ``text`` has the kept words, single-spaced.

    A word goes if a window of ``size`` words around it also starts earlier: in
    a document with a smaller id, or before in its own.  Windows are judged on
    the given texts.  A null text has no words; a null id comes after all
    others; rows that share an id do not remove each other's words; other
    columns are ignored.  A sketch too small for the corpus (it has
    2 ** ``sketch_power`` cells a row) costs time, never results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.select(F.coalesce("doc_id", F.lit(_LAST)).alias("_id"), "text", "doc_id")
    sketch = docs.sparkSession.sparkContext.broadcast(count_marks(texts.select("text"), size, sketch_power))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owned = batch.column(2)
            for row, end, data, offsets in w.chunks(batch.column(1)):
                found = w.split_words(data, offsets)
                begin, whole, marks, _ = _windows(found, size)
                held = sketch.value.repeated(marks)
                begin = begin[held]
                salt = w.mixed(np.arange(1, end - row + 1, dtype=np.uint64))  # tells the windows of different documents apart
                keys = whole[held] ^ salt[np.searchsorted(found.first, begin, "right") - 1]
                mine = owned.slice(row, end - row)
                firsts = mine.flatten().to_numpy().view(np.uint64) ^ np.repeat(salt, mine.value_lengths().fill_null(0).to_numpy())
                stays = np.zeros(len(keys), bool)
                stays[np.unique(keys, return_index=True)[1]] = True
                stays &= np.isin(keys, firsts)
                gone = _covered(begin[~stays], size, len(found.starts))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
                kept = []
                for i, n in enumerate(removed.tolist()):
                    text = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    kept.append(b" ".join(compress(text, ~gone[found.first[i]:found.first[i + 1]]) if n else text).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(found.first), pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    owners = _first_owners(keyed.select("_id", "text"), size, sketch)
    return keyed.join(owners, keyed["_id"] == owners["_owner"], "left").select("doc_id", "text", "_owned").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")
