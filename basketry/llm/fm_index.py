"""A compressed full-text index (FM-index) over sequences of numbers.

The index keeps the text's Burrows-Wheeler transform in a wavelet tree: one bit
vector for each binary digit of the symbols, with a count of ones for every 64 bits. Backward
search finds where a pattern occurs by one step for each of its symbols,
whatever the length of the text. Many patterns are searched side by side.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that tell how many ones stand before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.concatenate([[0], ones[:-1]]).astype(np.int32)
        self.total = int(ones[-1])

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below).astype(np.int64)


class WaveletTree:
    """Counts of a symbol before a place, for sequences of numbers below ``2 ** levels``."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.digits, self.ones, self.zeros = range(levels - 1, -1, -1), [], []
        for digit in self.digits:
            bit = (symbols >> digit) & 1 == 1
            self.ones.append(BitVector(bit))
            self.zeros.append(len(bit) - self.ones[-1].total)
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place, plus where its symbol begins
        among all symbols in wavelet order."""
        for digit, ones, zeros in zip(self.digits, self.ones, self.zeros):
            before = ones.rank(places)
            places = np.where((symbols >> digit) & 1, zeros + before, places - before)
        return places


class FMIndex:
    """An index of ``text``, whose suffixes are sorted by their first ``depth`` symbols.

    Symbols are numbers from 1; 0 marks the end of the text. Searches for up to
    ``depth`` symbols are exact.
    """

    def __init__(self, text: np.ndarray, depth: int):
        text = np.append(text, 0)
        n = len(text)
        rank, done = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        while done < depth:
            behind = np.zeros(n, np.int64)
            behind[:max(0, n - done)] = rank[done:] + 1
            rank = np.unique(rank * (n + 1) + behind, return_inverse=True)[1]
            done *= 2
        order = np.argsort(rank, kind="stable")
        self.size = n
        levels = max(1, int(text.max(initial=0)).bit_length())
        # The symbol before each suffix; the end stands before the first one.
        self.tree = WaveletTree(text[order - 1], levels)
        every = np.arange(1 << levels)
        self.begin = np.searchsorted(text[order], every)
        self.offset = self.tree.rank(every, np.zeros(len(every), np.int64))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One backward step: the intervals of each pattern with a symbol put before it."""
        shift = self.begin[symbols] - self.offset[symbols]
        return self.tree.rank(symbols, low) + shift, self.tree.rank(symbols, high) + shift

    def matching_statistics(self, stream: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols of ``stream`` up to each end occur more than once in the text, at most ``longest``.

        Also returns where the interval of these symbols begins in the order of suffixes: equal matches of
        one length begin at the same place. A match that can't be extended takes no more steps. At least ``longest``
        symbols must stand before each end.
        """
        lengths, begin = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        open_, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, longest + 1):
            low, high = self.extend(stream[ends[open_] - step], low, high)
            repeated = high - low > 1
            open_, low, high = open_[repeated], low[repeated], high[repeated]
            lengths[open_], begin[open_] = step, low
        return lengths, begin
