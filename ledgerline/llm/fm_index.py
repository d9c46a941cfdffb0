"""A compressed full-text index over sequences of numbers, searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, from one packed bit array per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, np.uint8)
            padded[:len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((packed, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position, plus a start that depends on the symbol alone."""
        for level, (packed, before, zeros) in enumerate(self.levels):
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbol >> (self.bits - 1 - level) & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search for patterns of at most ``depth`` symbols.

    Symbols are whole numbers from 0. Suffixes are sorted by at least ``depth``
    symbols, which settles every interval such a pattern can have.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        rank, step = symbols.astype(np.int64), 1
        while True:
            following = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)]) if step <= depth else None
            if following is None:
                break
            both = rank * (int(following.max(initial=0)) + 1) + following
            _, rank = np.unique(both, return_inverse=True)
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        last = symbols[self.suffixes - 1]
        self.tree = WaveletMatrix(last)
        kinds = int(symbols.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.origin = self.tree.rank(np.arange(kinds), np.zeros(kinds, np.int64))

    def match(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much of each row of ``patterns`` occurs more than once, from its end backwards.

        Returns the number of symbols matched so, and the interval of sorted suffixes that
        start with them. The search for a pattern ends with its last other occurrence, so
        text that repeats nothing costs a few steps only.
        """
        length = np.zeros(len(patterns), np.int64)
        low, high = np.zeros((2, len(patterns)), np.int64)
        active, start, end = np.arange(len(patterns)), np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.suffixes))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[active, column]
            before = self.smaller[symbol] - self.origin[symbol]
            start, end = before + self.tree.rank(symbol, start), before + self.tree.rank(symbol, end)
            more = end - start > 1
            active, start, end = active[more], start[more], end[more]
            low[active], high[active] = start, end
            length[active] += 1
        return length, low, high
