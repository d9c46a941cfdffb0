"""Vectorised words and word hashes over Arrow text columns.

Texts are read straight from Arrow's UTF-8 buffers in blocks of about a megabyte,
so memory stays bounded whatever the batch holds; only a single longer text makes
a longer block. Word classes are sets of ASCII bytes: every character beyond ASCII
belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Odd multipliers: odd numbers have inverses modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Words between white space (space and the control characters 9 to 13).
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False

# Words of letters and digits: ASCII letters and digits, and all beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers(base, max(BLOCK_BYTES, 1 << (n - 1).bit_length() if n else 1))[:n]


class Words(NamedTuple):
    """The words of a block of texts."""

    data: np.ndarray      # the block's bytes, lower-cased if asked
    starts: np.ndarray    # byte where each word starts
    ends: np.ndarray      # byte after its end
    hashes: np.ndarray    # 64-bit hash of each word
    offsets: np.ndarray   # words before each text, and their total number

    def text(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[a:b], self.ends[a:b]))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and byte offsets of consecutive blocks of texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray, lower: bool = True) -> Words:
    """Split a block of texts into words and hash each of them."""
    data = LOWER[data] if lower else data
    inside = member[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if len(starts):
        values = BYTE_VALUES[data]
        values *= powers(BYTE_BASE, len(data))
        values[~inside] = 0
        hashes = np.add.reduceat(values, starts) * powers(pow(BYTE_BASE, -1, 1 << 64), len(data))[starts]
        hashes = mix(hashes)
    else:
        hashes = np.empty(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` consecutive words from each word on, for all that are complete.

    Windows may span two texts; ``complete_windows`` tells which don't.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(WORD_BASE, len(hashes)), out=total[1:])
    return mix((total[width:] - total[:n]) * powers(pow(WORD_BASE, -1, 1 << 64), n))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to before its end, the same wherever they stand."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(WORD_BASE, len(hashes)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(pow(WORD_BASE, -1, 1 << 64), len(hashes) + 1)[starts])


def complete_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``window_hashes``, whether it lies within one text."""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.empty(0, bool)
    end = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(n) + width <= end[:n]
