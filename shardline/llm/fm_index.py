"""A full-text index over symbol sequences: backward search by wavelet ranks, positions by sampled suffixes."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class FmIndex:
    """Index of one shard: runs of positive symbols, each followed by a 0, which no pattern may hold.

    Suffixes are compared up to the end of their run, ties by position. The start of every run is sampled, so
    a walk back to a sampled suffix never leaves its run.
    """

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = self._suffix_order(text)
        before = np.empty_like(text)
        before[0], before[1:] = 0, text[:-1]
        self.last = before[order]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        self.bits = max(1, int(n_symbols).bit_length())
        self.ones, self.zeros = [], []
        level = self.last
        for bit in reversed(range(self.bits)):
            high = (level >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(high, dtype=np.int32)]))
            self.zeros.append(len(level) - int(self.ones[-1][-1]))
            level = np.concatenate([level[~high], level[high]])
        self.sampled = np.where((order % SAMPLE_EVERY == 0) | (self.last == 0), order, -1)

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Ranks by the first 1, 2, 4, ... symbols, until the longest run is covered."""
        size = len(text)
        stops = np.flatnonzero(text == 0)
        left = stops[np.searchsorted(stops, np.arange(size))] - np.arange(size)
        rank, reach = text.astype(np.int64), 1
        while reach <= left.max(initial=0):
            further = np.zeros(size, dtype=np.int64)
            further[:size - reach] = np.where(left[:size - reach] >= reach, rank[reach:] + 1, 0)
            rank = np.unique(rank * (further.max() + 1) + further, return_inverse=True)[1]
            reach *= 2
        return np.argsort(rank, kind="stable")

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the suffixes above each row."""
        start = np.zeros_like(row)
        for k, bit in enumerate(reversed(range(self.bits))):
            high = (symbol >> bit & 1).astype(bool)
            to_row, to_start = self.ones[k][row], self.ones[k][start]
            row = np.where(high, self.zeros[k] + to_row, row - to_row)
            start = np.where(high, self.zeros[k] + to_start, start - to_start)
        return row - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence. Shorter patterns have zeros in front."""
        alive = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), len(self.last), dtype=np.int64)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            ended = symbol == 0
            done.append((alive[ended], low[ended], high[ended]))
            alive, symbol, low, high = alive[~ended], symbol[~ended], low[~ended], high[~ended]
            low, high = (self.first_row[symbol] + self.rank(symbol, edge) for edge in (low, high))
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        done.append((alive, low, high))
        which, low, high = (np.concatenate(parts) for parts in zip(*done, strict=True))
        count = high - low
        row = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step to the suffix one symbol longer until a sampled one is met."""
        position, walking, steps = np.zeros(len(row), dtype=np.int64), np.arange(len(row)), 0
        while len(walking):
            known = self.sampled[row]
            position[walking[known >= 0]] = known[known >= 0] + steps
            walking, row = walking[known < 0], row[known < 0]
            row = self.first_row[self.last[row]] + self.rank(self.last[row], row)
            steps += 1
        return position
