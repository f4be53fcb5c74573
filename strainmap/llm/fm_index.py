"""An FM-index over many short runs of integer symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text are kept for locating matches.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Sorted suffixes of a text whose 0 symbols each end a run and all differ, by prefix doubling."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + ends.sum())
    step = 0
    while True:
        beyond = np.zeros(n, np.int64)
        if step:
            beyond[:n - step] = rank[step:]
        key = rank * (2 * n + int(symbols.max(initial=0)) + 2) + beyond
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[True], np.diff(key[order]) != 0]))
        if new.max(initial=0) == n:
            return order
        rank, step = new, max(1, 2 * step)


class WaveletMatrix:
    """Rank queries over a sequence: how often a symbol occurs before a place."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols).bit_length()))):
            ones = sequence >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(sequence) - int(before[-1])))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place."""
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            place = np.where(one, zeros + before[place], place - before[place])
            start = np.where(one, zeros + before[start], start - before[start])
        return place - start


class FmIndex:
    """Index of ``symbols`` (1 and up); each run, the last included, ends with a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        last = np.where(order > 0, symbols[order - 1], 0)
        size = int(symbols.max(initial=0))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size + 1))])
        self.last, self.ranks = last, WaveletMatrix(last, size)
        # run starts are kept too: a walk to the left never has to cross from one run into another
        kept = (order % SAMPLE == 0) | (last == 0)
        self.kept, self.places = kept, np.where(kept, order, -1)

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one suffix of each pattern; a row is right-aligned, with 0 before shorter patterns.

        Symbols that the text doesn't hold give an empty range.
        """
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for column in reversed(range(patterns.shape[1])):
            live = np.flatnonzero((patterns[:, column] > 0) & (low < high))
            symbol = patterns[live, column]
            absent = symbol >= len(self.smaller) - 1
            symbol = np.where(absent, 0, symbol)
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = np.where(absent, low[live], self.smaller[symbol] + self.ranks.rank(symbol, high[live]))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the text of each suffix: walk left to a kept one and count the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            symbol = self.last[rows[walking]]
            rows[walking] = self.smaller[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.places[rows] + steps
