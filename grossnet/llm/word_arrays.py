"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than the six ASCII white-space characters,
so word and line limits can be found on bytes. Spans are hashed with a
polynomial over their bytes, from running sums, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; it bounds the memory of the arrays.
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(_BASE), up(_INVERSE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        size = int(ends[j - 1] - base)
        power, inverse = _powers(1 << max(18, size.bit_length()))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


@dataclass
class Spans:
    """Spans of the texts of a slice: byte limits, number of the text, and where each text's spans begin."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@dataclass
class Texts:
    """Consecutive texts: their bytes, and the limits of each."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        first = np.searchsorted(starts, self.offsets)
        first[-1] = len(starts)
        return Spans(starts, ends, np.repeat(np.arange(len(self)), np.diff(first)), first)

    def words(self, between: np.ndarray = SPACE) -> Spans:
        """Runs of bytes other than those ``between`` words."""
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = ~between[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        limits = np.zeros_like(inside)
        limits[self.offsets] = True  # texts follow each other without a gap
        starts = np.flatnonzero(inside & (~before | limits))
        ends = np.flatnonzero(before & (~inside | limits))
        return self._spans(starts, ends)

    def lines(self) -> Spans:
        """Lines between newlines, without them; an empty text has none."""
        breaks = np.flatnonzero(self.data == 10)
        full = np.diff(self.offsets) > 0
        starts = np.union1d(self.offsets[:-1][full], breaks + 1)
        starts = starts[starts < len(self.data)]
        next_break = np.append(breaks, len(self.data))[np.searchsorted(breaks, starts)]
        text_end = self.offsets[np.searchsorted(self.offsets, starts, side="right")]
        return self._spans(starts, np.minimum(next_break, text_end))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of ``column``, nulls as empty ones, in runs of about ``most`` bytes, each with its first row."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        stop = min(max(stop, row + 1), row + 65_535, len(column))
        yield row, Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
