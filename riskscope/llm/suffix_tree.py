"""Suffix trees of number sequences, and longest common extensions by way of lowest common ancestors."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's tree of a sequence of positive numbers, toured so that common prefixes take constant time.

    ``ranks`` gives the place of every suffix in alphabetical order. Building takes time in proportion to the
    sequence and up to about 500 bytes a number.
    """

    def __init__(self, sequence: list[int]):
        self.symbols = [*sequence, 0]  # an end mark that is smaller than all others
        self.width = max(self.symbols) + 1
        self._build()
        leaves, turns = self._tour(backwards=False)
        self.ranks = np.empty(len(leaves), np.int64)
        self.ranks[leaves] = np.arange(len(leaves))
        self.lowest = [np.array(turns, np.int32)]  # of 1, 2, 4 ... turns, the lowest
        while (reach := 1 << len(self.lowest)) <= len(turns):
            below = self.lowest[-1]
            self.lowest.append(np.minimum(below[: len(turns) - reach + 1], below[reach // 2 :][: len(turns) - reach + 1]))

    def _build(self) -> None:
        """Add one symbol after the other; ``first`` and ``last`` bound the label of the edge into each node."""
        symbols, width, size = self.symbols, self.width, len(self.symbols)
        first, last, link, edges = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + symbols[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(first)
                    first.append(at)
                    last.append(size)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    begin = first[child]
                    span = last[child] - begin
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if symbols[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(first)
                    first += begin, at
                    last += begin + length, size
                    link += 0, 0
                    first[child] = begin + length
                    edges[key] = middle
                    edges[middle * width + symbols[begin + length]] = child
                    edges[middle * width + symbol] = middle + 1
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        self.children, self.ended = children.tolist(), (keys[order] % width == 0).tolist()
        self.bounds = np.searchsorted(keys[order], np.arange(len(first) + 1) * width).tolist()
        self.labels = (np.array(last) - np.array(first)).tolist()

    def _tour(self, backwards: bool) -> tuple[list[int], list[int]]:
        """Leaves, as starts of their suffixes, in order, and the depth at which the tour turned before each.

        That is the depth of the lowest common ancestor of a leaf and the one before it. ``backwards`` reverses
        the order of the symbols, but for the end mark, which stays the smallest.
        """
        children, bounds, labels, ended, size = self.children, self.bounds, self.labels, self.ended, len(self.symbols)
        leaves, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            a, b = bounds[node], bounds[node + 1]
            if a == b:
                leaves.append(size - depth)
                turns.append(turn)
                continue
            below = children[a:b]
            if not backwards:
                below.reverse()
            elif ended[a]:
                below = [*below[1:], below[0]]
            foremost = below.pop()
            stack += [(child, depth + labels[child], depth) for child in below]
            stack.append((foremost, depth + labels[foremost], turn))
        return leaves, turns

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at each pair of different places have in common."""
        a, b = self.ranks[left], self.ranks[right]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for n in np.unique(level):
            here = np.flatnonzero(level == n)
            found[here] = np.minimum(self.lowest[n][a[here]], self.lowest[n][b[here] - (1 << int(n))])
        return found

    def lyndon_ends(self, backwards: bool) -> np.ndarray:
        """For each place, where the longest Lyndon word that starts there ends: the next smaller suffix."""
        ranks = self.ranks.tolist()
        if backwards:
            for rank, leaf in enumerate(self._tour(True)[0]):
                ranks[leaf] = rank
        size = len(ranks) - 1
        ends, later = [size] * size, [size]
        for at in range(size - 1, -1, -1):
            rank = ranks[at]
            while ranks[later[-1]] > rank:
                later.pop()
            ends[at] = later[-1]
            later.append(at)
        return np.array(ends, np.int64)


def periodic_runs(sequence: list[int]) -> np.ndarray:
    """All maximal stretches that repeat their smallest period at least twice: rows of (start, length, period).

    The smallest rotation of a run's period is, in the order of the symbols or its reverse, the longest Lyndon
    word that starts at its place. So these words are the candidates, and common extensions of the sequence
    and of its reversal show how far each one's period reaches to both sides.
    """
    size = len(sequence)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    forward, reverse = SuffixTree(sequence), SuffixTree(sequence[::-1])
    starts = np.tile(np.arange(size), 2)
    ends = np.concatenate([forward.lyndon_ends(False), forward.lyndon_ends(True)])
    left = reverse.common(size - starts, size - ends)
    right = forward.common(starts, ends)
    period = ends - starts
    runs = np.stack([starts - left, left + period + right, period], axis=1)
    return np.unique(runs[runs[:, 1] >= 2 * period], axis=0)
