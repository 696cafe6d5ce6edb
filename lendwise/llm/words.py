"""Words of many texts at once, as positions and hashes in numpy arrays.

Spark hands a task its rows as Arrow batches.  All texts of a batch lie in one
byte buffer, so words are found, and runs of words hashed, for thousands of
documents with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together; a longer text is worked on alone.
CHUNK_BYTES = 1 << 21

#: True for bytes that belong to words: everything but the six ASCII white-space characters.
PRINTED = np.ones(256, bool)
PRINTED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(22, n.bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The hashes with all bits depending on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of values[start:end]; equal runs have equal hashes wherever they lie."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte positions in ``data`` and, per text, its first word's number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than there are texts

    def hashes(self) -> np.ndarray:
        return _run_hashes(_CODES[self.data], self.starts, self.ends)

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word and hash of every run of ``n`` words that lies in one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        begin = np.flatnonzero(np.arange(len(hashes)) + n <= last)
        return begin, _run_hashes(hashes, begin, begin + n) if len(begin) else np.empty(0, np.uint64)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct runs of ``n`` words of all texts: each text's first row, and the hashes, ascending within a text.

        A text of fewer words is one run; a text without words has none.
        """
        hashes, size = self.hashes(), np.diff(self.first)
        begin, found = self.windows(hashes, n)
        short = np.flatnonzero((size > 0) & (size < n))
        whole = _run_hashes(hashes, self.first[short], self.first[short + 1]) if len(short) else np.empty(0, np.uint64)
        text = np.concatenate([np.searchsorted(self.first, begin, "right") - 1, short])
        found = np.concatenate([found, whole])
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(found), bool)
        new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        return np.searchsorted(text[new], np.arange(len(self.first))), found[new]

    def text(self, a: int, b: int) -> bytes:
        """Words a to b, joined by single spaces."""
        raw = self.data[self.starts[a]:self.ends[b - 1]].tobytes() if b > a else b""
        return b" ".join(raw.split())


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of a string column: first and last row, their bytes, and each text's start in them."""
    texts = texts.cast(pa.large_string()) if pa.types.is_string(texts.type) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = PRINTED) -> Words:
    """The words of texts that lie one after another in ``data``, as ``offsets`` tells."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges + 1]
    closes[edges - 1] |= inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))
