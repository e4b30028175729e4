"""An FM-index over word numbers, searched for many patterns at once.

The indexed sequence holds positive numbers in runs, each ended by a 0 that no pattern contains.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; every 0 ranks as a number of its own."""
    n, ends = len(text), text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    step = 0
    while True:
        key = rank
        if step:
            key = rank * (n + 1)
            key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        key = key[order]
        places = np.cumsum(np.append(0, key[1:] != key[:-1]))
        if places[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = places
        step = max(1, 2 * step)


class WaveletMatrix:
    """Counts how often a number occurs in a prefix of a sequence, bit by bit."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            ones = (values >> bit) & 1
            before = np.append(0, np.cumsum(ones)).astype(np.int64)
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, value: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Occurrences of each ``value`` among the first ``upto`` numbers."""
        low, high = np.zeros_like(upto), upto
        for bit, before, zeros in self.levels:
            one = (value >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FmIndex:
    """Backward search for patterns, and their places from every ``sample``-th suffix position."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        order = suffix_order(text)
        self.last = text[order - 1]  # the number before each suffix, in the order of the suffixes
        self.ranks = WaveletMatrix(self.last)
        self.first = np.append(0, np.cumsum(np.bincount(text)))  # where the suffixes begin that start with a number
        # The start of a run is always sampled, so that no walk passes the 0 before it.
        sampled = (order % sample == 0) | (self.last == 0)
        self.sampled = np.append(0, np.cumsum(sampled))
        self.places = order[sampled]

    def _step(self, value: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[value] + self.ranks.rank(value, row)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and start position of every occurrence; one pattern a row, all of one length."""
        found = np.flatnonzero((patterns < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.last))
        for column in reversed(range(patterns.shape[1])):
            value = patterns[found, column]
            low, high = self._step(value, low), self._step(value, high)
            some = high > low
            found, low, high = found[some], low[some], high[some]
        times = high - low
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(found, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one and add the steps taken."""
        places, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            at = self.sampled[rows]
            there = self.sampled[rows + 1] > at
            places[walking[there]] = self.places[at[there]] + steps
            walking, rows = walking[~there], rows[~there]
            rows = self._step(self.last[rows], rows)
            steps += 1
        return places
