"""The best segmentations of many words at once, and a table that remembers them.

The lattices of all words stand side by side in the same arrays: a node for each place in a word, and an edge for
each piece that ends there, longest first. Both searches then take one step in all words together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, count

import ahocorasick
import numpy as np

REMEMBERED_CHARACTERS = 3_000_000  # about 300,000 words
TOGETHER = 1 << 14
NEVER = float("-inf")


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each start in turn, as many consecutive numbers from it as its size says."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Paths:
    """Per word (row) and rank (column): the path's score, and where its `size` ids begin in `ids`.

    Where a word has fewer paths, the score is minus infinity and the size 0.
    """

    score: np.ndarray
    start: np.ndarray
    size: np.ndarray
    ids: np.ndarray

    def take(self, rows: np.ndarray) -> Paths:
        start, size = self.start[rows], self.size[rows]
        return Paths(self.score[rows], (np.cumsum(size) - size.ravel()).reshape(size.shape), size, self.ids[runs(start.ravel(), size.ravel())])

    def extend(self, more: Paths) -> Paths:
        return Paths(np.concatenate([self.score, more.score]), np.concatenate([self.start, more.start + len(self.ids)]),
                     np.concatenate([self.size, more.size]), np.concatenate([self.ids, more.ids]))


def no_paths(best: int) -> Paths:
    return Paths(np.empty((0, best)), np.empty((0, best), np.int64), np.empty((0, best), np.int64), np.empty(0, np.int32))


class PathSearch:
    """Forward Viterbi scores and a backward A-star search, for all words of a list together.

    The automaton gives each piece's number in `widths` and `weights`. A character that is no piece costs
    `unknown`, and `spell` gives its ids.
    """

    def __init__(self, automaton: ahocorasick.Automaton, widths: list[int], weights: list[float], unknown: float, spell: Callable[[str], list[int]], gap: str) -> None:
        self.automaton, self.spell, self.gap = automaton, spell, gap
        self.unknown, self.stay = len(widths), len(widths) + 1  # two more edges: one unknown character, and none at a word's start
        self.widths, self.weights = np.array([*widths, 1, 0]), np.array([*weights, unknown, 0.0])

    def search(self, words: list[str], best: int) -> Paths:
        if not words:
            return no_paths(best)
        length = np.array([len(word) for word in words])
        order = np.argsort(-length, kind="stable")
        length, text = length[order], self.gap.join([words[i] for i in order])
        first = np.cumsum(length + 1) - length - 1
        self._build(text, first)
        score = self._forward(first, length)
        total, steps = self._backward(first, length, score, best)
        size, ids = self._trace(text, total, steps)
        back = np.argsort(order)
        return Paths(total[back], (np.cumsum(size) - size.ravel()).reshape(size.shape)[back], size[back], ids)

    def _build(self, text: str, first: np.ndarray) -> None:
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        end, piece = found[:, 0] + 1, found[:, 1]
        alone = np.full(len(text) + 1, self.unknown)
        alone[end[self.widths[piece] == 1]] = -1
        alone[first] = self.stay
        more = np.flatnonzero(alone >= 0)
        end, piece = np.concatenate([end, more]), np.concatenate([piece, alone[more]])
        order = np.argsort(end, kind="stable")
        end, self.piece = end[order], piece[order]
        self.start, self.weight = end - self.widths[self.piece], self.weights[self.piece]
        self.edges = np.bincount(end, minlength=len(text) + 1)
        self.first_edge = np.cumsum(self.edges) - self.edges

    def _forward(self, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The best score of each node from its word's start; the longest words come first."""
        score = np.zeros(len(self.edges))
        for place in range(1, length[0] + 1):
            nodes = first[:np.searchsorted(-length, -place, side="right")] + place
            sizes = self.edges[nodes]
            edges = runs(self.first_edge[nodes], sizes)
            score[nodes] = np.maximum.reduceat(score[self.start[edges]] + self.weight[edges], np.cumsum(sizes) - sizes)
        return score

    def _backward(self, first: np.ndarray, length: np.ndarray, score: np.ndarray, best: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The scores of each word's best paths, and the steps taken.

        Forward scores say exactly how good the rest of a partial path can be, so the `best` most promising ones
        of a word are enough. Of equal ones, those that go on from a better path come first, then longer pieces.
        """
        total, steps = np.full((len(first), best), NEVER), []
        words, at = np.arange(len(first)), np.repeat((first + length)[:, None], best, axis=1)
        after = np.where(np.arange(best) == 0, 0.0, np.full(at.shape, NEVER))
        while len(words):
            sizes = self.edges[at]
            edges = runs(self.first_edge[at].ravel(), sizes.ravel())
            origin = np.repeat(np.arange(at.size), sizes.ravel())
            reached = after.ravel()[origin] + self.weight[edges]
            estimate = reached + score[self.start[edges]]
            sizes = sizes.sum(axis=1)
            begin = np.cumsum(sizes) - sizes
            chosen = np.empty(at.shape, np.int64)
            after = np.empty(at.shape)
            for rank in range(best):
                top = np.maximum.reduceat(estimate, begin)
                equal = np.flatnonzero(estimate == np.repeat(top, sizes))
                chosen[:, rank] = equal[np.searchsorted(equal, begin)]
                after[:, rank] = np.where(top > NEVER, reached[chosen[:, rank]], NEVER)
                estimate[chosen[:, rank]] = NEVER
            steps.append((words, edges[chosen], origin[chosen] % best))
            total[words] = after
            begins = first[words][:, None]
            at = np.where(after > NEVER, self.start[edges[chosen]], begins)
            going = (at != begins).any(axis=1)
            words, at, after = words[going], at[going], after[going]
        return total, steps

    def _trace(self, text: str, total: np.ndarray, steps: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each path has, and all ids, path by path."""
        best = total.shape[1]
        rank = np.tile(np.arange(best), (len(total), 1))
        edges, paths = [], []
        for words, taken, origin in reversed(steps):
            edges.append(np.take_along_axis(taken, rank[words], axis=1).ravel())
            paths.append((words[:, None] * best + np.arange(best)).ravel())
            rank[words] = np.take_along_axis(origin, rank[words], axis=1)
        edge, path = np.concatenate(edges), np.concatenate(paths)
        real = (self.piece[edge] != self.stay) & (total.ravel()[path] > NEVER)
        edge, path = edge[real], path[real]
        order = np.argsort(path, kind="stable")
        edge, path = edge[order], path[order]
        ids = self.piece[edge].astype(np.int32)
        unknown = np.flatnonzero(ids == self.unknown)
        if len(unknown):
            spelled = [self.spell(text[i]) for i in self.start[edge[unknown]]]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            ids, path = np.repeat(ids, sizes), np.repeat(path, sizes)
            ids[ids == self.unknown] = list(chain.from_iterable(spelled))
        return np.bincount(path, minlength=total.size).reshape(total.shape), ids


class WordTable:
    """The paths of words met lately, by row number. When it is full, the half used last stays."""

    def __init__(self, search: Callable[[list[str]], Paths], best: int) -> None:
        self.search = search
        self.paths = no_paths(best)
        self.length, self.used, self.turn = np.empty(0, np.int64), np.empty(0, np.int64), 0
        self._number([])

    def _number(self, words: list[str]) -> None:
        self.rows = defaultdict(count(len(words)).__next__, zip(words, range(len(words))))

    def look_up(self, words: list[str]) -> np.ndarray:
        """Each word's row in `paths`, good until the next call. A word is searched once for all its occurrences."""
        if self.length.sum() > REMEMBERED_CHARACTERS:
            self._forget()
        known = len(self.rows)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if len(self.rows) > known:
            new = list(self.rows)[known:]
            for first in range(0, len(new), TOGETHER):
                self.paths = self.paths.extend(self.search(new[first:first + TOGETHER]))
            self.length = np.concatenate([self.length, [len(word) for word in new]])
            self.used = np.concatenate([self.used, np.zeros(len(new), np.int64)])
        self.turn += 1
        self.used[rows] = self.turn
        return rows

    def _forget(self) -> None:
        latest = np.argsort(-self.used, kind="stable")
        kept = np.sort(latest[np.cumsum(self.length[latest]) <= REMEMBERED_CHARACTERS // 2])
        words = list(self.rows)
        self._number([words[row] for row in kept])
        self.paths, self.length, self.used = self.paths.take(kept), self.length[kept], self.used[kept]
