"""Words of whole Arrow text columns as NumPy arrays.

Texts are split and hashed byte by byte for a slice of many rows at once, so
a task spends nanoseconds per character and holds a few megabytes, however
long its texts are.  Hashes are 64 bit and equal on every machine and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd 64-bit multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE, WORD_BASE, MIX = (np.uint64(x) for x in
                             (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))
SLICE_BYTES = 2_000_000


def _byte_table(separators: list[range]) -> np.ndarray:
    """Each byte lower-cased (A-Z only), or 0 if it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for span in separators:
        table[list(span)] = 0
    table[0] = 0
    return table


#: Words of ASCII letters and digits and any other non-ASCII characters.
ALNUM = _byte_table([range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of a slice of rows: row i has words first[i] to first[i + 1]."""

    data: np.ndarray      # lower-cased bytes of the slice
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    first: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray   # row i has bytes offsets[i] to offsets[i + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * MIX
    return h ^ (h >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its rows' offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of at most ``most`` bytes of text (or one longer row): from, to, bytes, offsets."""
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the rows: longest runs of bytes that ``table`` doesn't map to 0."""
    low = table[data]
    inside = np.concatenate([[False], low != 0, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(low * powers(BYTE_BASE, len(data)), out=total[1:])
    inverse = powers(np.uint64(pow(int(BYTE_BASE), -1, 1 << 64)), len(data) + 1)
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(low, starts, ends, np.searchsorted(starts, offsets), hashes, offsets)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words; callers leave out those that cross rows."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k, factor in enumerate(powers(WORD_BASE, n)):
        out += hashes[k:k + len(out)] * factor
    return mix(out + np.uint64(n))


def shingles(words: Words, n: int) -> Iterator[np.ndarray]:
    """Per row, the hashes of its n-word shingles in text order.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    every = grams(words.hashes, n)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield every[a:b - n + 1] if b - a >= n else grams(words.hashes[a:b], b - a) if b > a else every[:0]
