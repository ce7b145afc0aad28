"""FM-index over the words of many texts."""

from __future__ import annotations

import numpy as np

from skyledger.llm.text_arrays import numbered


class WordIndex:
    """Counts and locates word sequences by backward search.

    ``words`` are the 64-bit hashes of all words, text after text, with 0 between
    texts. The suffix order comes from prefix doubling over ranks. Its last column
    (the word before each suffix) is kept as a wavelet matrix: for each bit of the
    word's number the running count of ones, which answers ranks by one lookup. Of
    the suffix positions only every ``step``-th of the text is kept.
    """

    def __init__(self, words: np.ndarray, step: int = 4):
        self.known, numbers = numbered(words)
        numbers = np.append(numbers + np.int32(1), np.int32(0))  # the text's end is the smallest and only 0
        order = _suffix_order(numbers)
        self._sampled = np.concatenate([[0], np.cumsum(order % step == 0)])
        self._samples = order[order % step == 0]
        symbols = numbers[order - 1]
        self.levels = []
        self.bits = range(int(numbers.max()).bit_length() - 1, -1, -1)
        for bit in self.bits:
            ones = (symbols & (1 << bit)) != 0
            count = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((count, len(symbols) - int(count[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(len(self.known) + 1)
        before = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(every)))[:-1]])
        self.offset = before - self._map(every, np.zeros(len(every), np.int64))

    def _map(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, (ones, zeros) in zip(self.bits, self.levels):
            at = ones[row]
            row = np.where((symbol >> bit) & 1 == 1, zeros + at, row - at)
        return row

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one word earlier."""
        symbol = np.zeros(len(row), np.int64)
        for ones, zeros in self.levels:
            at = ones[row]
            one = ones[row + 1] > at
            row = np.where(one, zeros + at, row - at)
            symbol = 2 * symbol + one
        return row + self.offset[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of phrases of equal length, a row each: the phrase's row number and the start."""
        symbols = np.searchsorted(self.known, phrases)
        there = (self.known[np.minimum(symbols, len(self.known) - 1)] == phrases).all(axis=1)
        which, symbols = np.flatnonzero(there), symbols[there] + 1
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.levels[0][0]) - 1)
        for column in range(phrases.shape[1] - 1, -1, -1):
            at = symbols[:, column]
            low, high = self._map(at, low) + self.offset[at], self._map(at, high) + self.offset[at]
            found = high > low
            which, symbols, low, high = which[found], symbols[found], low[found], high[found]
        times = high - low
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(which, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(rows):
            known = self._sampled[rows + 1] > self._sampled[rows]
            found[open_[known]] = self._samples[self._sampled[rows[known]]] + steps
            open_, rows = open_[~known], self._previous(rows[~known])
            steps += 1
        return found


def _suffix_order(numbers: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the last number must be the only smallest one."""
    size, width = len(numbers), int(len(numbers)).bit_length()
    packed = 3 * width < 64  # then a sort of plain numbers, much faster than an argsort, also carries the positions
    order = np.arange(size)
    rank, ahead, open_ = numbers.astype(np.int64), 0, np.arange(size)
    while len(open_):
        start = order[open_]
        key = rank[start] << width
        if ahead:
            key |= np.where(start + ahead < size, rank[np.minimum(start + ahead, size - 1)], 0)
        if packed:
            key = np.sort(key << width | start)
            start, key = key & ((1 << width) - 1), key >> width
        else:
            by = np.argsort(key, kind="stable")
            start, key = start[by], key[by]
        order[open_] = start
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        rank[start] = open_[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        alone = first & np.append(first[1:], True)
        open_, ahead = open_[~alone], max(1, 2 * ahead)
    return order
