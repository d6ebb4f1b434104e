"""Words of whole Arrow string columns as 64-bit hashes, computed on their UTF-8 bytes in numpy.

Both word rules work byte by byte, because every byte of a character outside ASCII is 0x80 or
above and belongs to a word:

* ``SPACED``: a word is a run without blanks and the controls tab to carriage return;
* ``ALPHANUMERIC``: a word is a run of ASCII letters, digits and characters outside ASCII.

A-Z are lower-cased first; other letters stay as they are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the working memory (about 60 bytes for each byte of text).
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@functools.lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, 1 << n.bit_length())[:n]


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower()
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x80:] = True
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a common 64-bit hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random 64-bit value for each byte value, so that similar bytes don't give similar sums.
SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


class Spans:
    """Hashes of any spans of a sequence of symbols, each found from one running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_MULTIPLIER, len(values)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, len(self.sums))[starts]
        return mix(sums + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, which also end where a text ends (``offsets``)."""
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = inside[first]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | start[1:]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of consecutive texts.

    ``data`` holds the bytes of all texts, text ``i`` from ``offsets[i]`` to ``offsets[i + 1]``.
    Returns the word hashes in order and, for each text, where its words start (one more at the end).
    """
    starts, ends = runs(inside[data], offsets)
    return Spans(SYMBOLS[data]).hashes(starts, ends), np.searchsorted(starts, offsets)


def texts_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    low, high = int(at[0]), int(at[-1])
    return (np.frombuffer(data, np.uint8)[low:high] if high > low else np.empty(0, np.uint8)), at - low


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First row and end of each block of whole rows with up to ``size`` values, or of one larger row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A column's texts as bytes and offsets, in blocks of about ``size`` bytes of whole texts."""
    data, offsets = texts_of(column)
    for low, high in row_blocks(offsets, size):
        at = offsets[low : high + 1]
        yield data[at[0] : at[-1]], at - at[0]


def documents(column: pa.Array | pa.ChunkedArray, inside: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each text of a column."""
    for data, offsets in blocks(column):
        hashes, bounds = hash_words(data, offsets, inside)
        for i in range(len(offsets) - 1):
            yield hashes[bounds[i] : bounds[i + 1]]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        total = total * np.uint64(_MULTIPLIER) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(total + np.uint64(size)))
