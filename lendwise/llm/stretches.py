"""Encoding texts stretch by stretch, each distinct stretch once.

Byte-level BPE first splits a text by a pattern that always starts a new match
at a single space before a word, and wherever a run of letters ends.  So a text
can be cut there, and the same stretches, mostly a space and a word, come again
and again.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import filterfalse
from operator import length_hint
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

#: Unicode white space.
SPACE = r"\t-\r \x85\xa0  -     　"
_STRETCH = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?![A-Za-z\x80-\U0010ffff])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
_WORD_START = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")

#: Bytes of stretches and their ids that a Python worker remembers.
REMEMBERED = 1 << 27
#: Longer stretches are encoded each time, and bytes that a remembered one takes beside its text and value.
_LONGEST, _OVERHEAD = 64, 170
#: Characters of one text that are encoded together.
_PART = 1 << 18
#: Documents that are worked on together; a batch of Spark's can hold many times more.
_ROWS = 256


def is_word(stretch: str) -> bool:
    """True for letters with or without a space ahead: the split pattern matches that as a whole."""
    return stretch.isalpha() or (stretch[0] == " " and stretch[1:].isalpha())


def stretches(text: str, pattern: re.Pattern = _STRETCH) -> Iterator[list[str]]:
    """The text's stretches, a part of the text at a time; parts end before a word."""
    at = 0
    while at < len(text):
        cut = _WORD_START.search(text, at + _PART) if len(text) - at > _PART else None
        end = cut.start() if cut else len(text)
        yield pattern.findall(text, at, end)
        at = end


class Remembered(dict):
    """Values by stretch.  Of stretches beyond ``limit`` bytes, those used longest ago are forgotten.

    ``make`` gives the values of a list of new stretches: tokenizers take many at a time in half the time.
    """

    def __init__(self, make: Callable[[list[str]], Iterable[object]], size: Callable[[object], int] = len, limit: int = REMEMBERED):
        self.make, self.size, self.limit = make, size, limit
        self.older: dict[str, object] = {}
        self.held = 0
        self.ahead: Iterator[str] = iter([])
        self.gaps: list[int] = []

    def __missing__(self, stretch: str) -> None:
        self.gaps.append(-1 - length_hint(self.ahead))  # its place, counted from the part's end

    def of(self, part: list[str]) -> list:
        """The values of all stretches of a part, in order."""
        if self.held > self.limit // 2:
            self.older = dict(self)
            self.clear()
            self.held = 0
        self.ahead, self.gaps = iter(part), []
        values = [*map(self.__getitem__, self.ahead)]  # most stretches are known, so each is looked up once
        if not self.gaps:
            return values
        new = dict.fromkeys([part[at] for at in self.gaps])
        unknown = [*filterfalse(self.older.__contains__, new)]
        if len(unknown) < len(new):
            new = {stretch: self.older.get(stretch) for stretch in new}
        new.update(zip(unknown, self.make(unknown), strict=True))
        self.update(new)
        for at in self.gaps:
            values[at] = new[part[at]]
        for stretch in [x for x in new if len(x) > _LONGEST]:
            del self[stretch], new[stretch]
        self.held += _OVERHEAD * len(new) + sum(map(len, new)) + sum(map(self.size, new.values()))
        return values


class StretchEncoder:
    """Token ids of texts, packed as little-endian unsigned 32-bit integers; ``encode`` gives those of each stretch of a list."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], remembered: int = REMEMBERED):
        self.known = Remembered(lambda new: [struct.pack(f"<{len(ids)}I", *ids) for ids in encode(new)], limit=remembered)

    def ids(self, text: str) -> bytes:
        return b"".join([b"".join(self.known.of(part)) for part in stretches(text)])


_kept: list[tuple[object, object]] = []


def kept(vocabulary: object, make: Callable[[], T]) -> T:
    """What ``make`` returns for a vocabulary, made anew only if it is not the one used last.

    Spark runs many tasks in one Python worker, so later tasks start with the
    stretches that earlier ones have encoded.
    """
    if not _kept or _kept[0][0] != vocabulary:
        _kept[:] = [(vocabulary, make())]
    return _kept[0][1]


def kept_encoder(vocabulary: object, encode: Callable[[], Callable[[list[str]], Iterable[Sequence[int]]]]) -> StretchEncoder:
    """The encoder of a vocabulary, whose function for new stretches ``encode`` makes."""
    return kept(vocabulary, lambda: StretchEncoder(encode()))


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made of one takes little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def packed_ids(batches: Iterator[pa.RecordBatch], encoder: StretchEncoder, end: bytes = b"") -> Iterator[pa.RecordBatch]:
    """Batches (id, text) as (id, ids); ``end`` follows the ids of every text."""
    for batch in few_rows(batches):
        ids = [encoder.ids(text.as_py()) + end for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
