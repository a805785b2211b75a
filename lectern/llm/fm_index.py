"""An FM-index over a sequence of numbers: counts and finds phrases without scanning."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, step, n = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of ``text``, an array of numbers from 1.

    The last column of the sorted rotations is held in a wavelet tree, one array of
    running bit counts a level, and every ``every``-th text position is kept, from
    which the others are reached step by step.
    """

    def __init__(self, text: np.ndarray, every: int = 8) -> None:
        text = np.append(np.asarray(text, dtype=np.int64), 0)
        order = suffix_array(text)
        last = text[order - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sample = np.where((order % every == 0), order, -1)
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(last) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column above the given row."""
        start = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit) & 1 == 1
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return rows - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (from, to) whose suffixes begin with each phrase; phrases are rows, filled up with 0 on the left."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.first_row[-1])
        for symbols in phrases.T[::-1]:
            live = (symbols > 0) & (high > low) & (symbols < len(self.first_row) - 1)
            high[(symbols >= len(self.first_row) - 1)] = 0
            at = symbols[live]
            low[live] = self.first_row[at] + self.rank(at, low[live])
            high[live] = self.first_row[at] + self.rank(at, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(open_ := np.flatnonzero(self.sample[rows] < 0)):
            at = rows[open_]
            start, symbol = np.zeros_like(at), np.zeros_like(at)
            for bit, ones, zeros in self.levels:
                up = ones[at + 1] > ones[at]
                symbol |= up.astype(np.int64) << bit
                at = np.where(up, zeros + ones[at], at - ones[at])
                start = np.where(up, zeros + ones[start], start - ones[start])
            rows[open_] = self.first_row[symbol] + at - start
            steps[open_] += 1
        return self.sample[rows] + steps
