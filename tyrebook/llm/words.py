"""Words of whole Arrow string columns as numpy arrays, without a Python loop over words.

A word is a run of bytes other than the ASCII white space U+0009 to U+000D and U+0020. Every
function works on a slice of rows at a time, so memory follows the longest single text rather
than the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C17)
BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of a slice of texts: byte buffer, byte span of each word and the row it belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def first(self) -> np.ndarray:
        """Index of the first word of each row, with the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes together; a longer text stands alone."""
    _, offsets = text_bytes(column)
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield begin, end
        begin = end


def split_words(column: pa.Array) -> Words:
    """Finds the words of each text."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SPACE[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    edge = np.unique(edge[inside[edge] & inside[edge - 1]])
    begins[edge] = ends[edge] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends), np.searchsorted(offsets, start, "right") - 1, len(offsets) - 1)


def mix(value: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def hash_words(words: Words, lower: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` ignores the case of A-Z."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    data = LOWER[words.data] if lower else words.data
    length = words.end - words.start
    powers = np.cumprod(np.full(int(length.max()), BASE + np.uint64(8 * seed), np.uint64))
    first = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    held = BYTE_KEYS[data[place + np.repeat(words.start, length)]] * powers[place]
    return mix(np.add.reduceat(held, first) + length.astype(np.uint64))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; the last ``size - 1`` places are dropped."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * BASE + hashes[k:k + count]
    return mix(out)
