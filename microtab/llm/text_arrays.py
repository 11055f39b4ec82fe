"""Hashing every word or window of many texts at once with numpy.

A batch of texts is one array of bytes. With prefix sums of byte values times
powers of an odd number, the hash of any stretch is one subtraction and one
product modulo 2**64, so all windows of all texts cost a few array
operations. Texts are taken in slices of bounded size; a longer text is a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)

#: The bytes between words: space and the ASCII controls from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


class Stretches:
    """Hashes of stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_STEP, len(values))[:len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power_table(_BACK, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Slice:
    """Neighbouring texts of a column: text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and row ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a column of texts into slices; a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield Slice(first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


@dataclass
class Words:
    """All words of a slice: their hashes, and for text ``i`` the words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def words_of(part: Slice, fold: np.ndarray = SAME, between: np.ndarray = BLANK) -> Words:
    """Hash the words of a slice, each byte replaced through ``fold`` first."""
    inside = ~between[part.data]
    n = len(inside)
    fresh, last = inside.copy(), inside.copy()
    fresh[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = part.offsets[(part.offsets > 0) & (part.offsets < n)]
    fresh[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    hashes = Stretches(BYTE_VALUES[fold[part.data]]).hashes(starts, ends)
    return Words(hashes, np.searchsorted(starts, part.offsets))


def windows_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` words that lie in one text, and the text of each."""
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words.offsets[:-1][texts] + within, texts
