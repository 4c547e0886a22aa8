"""Suffix arrays, longest-previous-factor tests and an FM-index over integer sequences, in numpy."""

from __future__ import annotations

import numpy as np


def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` and each key's dense rank."""
    order = np.argsort(keys)
    steps = np.empty(len(keys), "int64")
    steps[:1] = 0
    np.cumsum(keys[order[1:]] != keys[order[:-1]], out=steps[1:])
    rank = np.empty_like(steps)
    rank[order] = steps
    return order, rank


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order, by prefix doubling; an end sorts first."""
    order, rank = ranks(symbols)
    size, n = 1, len(symbols)
    while size < n and rank[order[-1]] < n - 1:
        later = np.zeros(n, "int64")
        later[: n - size] = rank[size:] + 1
        order, rank = ranks(rank * (n + 1) + later)
        size *= 2
    return order


def prefix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``data`` as far as its first ``length`` bytes decide, by prefix doubling.

    Only suffixes of at least ``length`` bytes take part. Also each one's dense rank: suffixes whose
    first ``length`` bytes are equal have the same.
    """
    rank, size, n = data.astype("int64"), 1, len(data) + 1
    while size < 4 and 2 * size <= length:  # up to four bytes, numbers compare as their bytes do
        rank, size = rank[:-size] << 8 * size | rank[size:], 2 * size
    rank = ranks(rank)[1]
    while 2 * size <= length:
        rank, size = ranks(rank[:-size] * n + rank[size:])[1], 2 * size
    rest = length - size
    return ranks(rank[: len(rank) - rest] * n + rank[rest:])


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest one before it with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    moving = np.flatnonzero(found >= 0)
    while len(moving):
        moving = moving[values[found[moving]] >= values[moving]]
        found[moving] = found[found[moving]]  # all places jumped over are at least as large
        moving = moving[found[moving] >= 0]
    return found


def has_earlier_copy(order: np.ndarray, rank: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor at each suffix reaches the length for which ``rank`` is.

    The longest match with a smaller ``position`` is next to the suffix in suffix order once larger
    positions are left out, so the previous and the next smaller position are all there is to look at.
    """
    ranked, place = rank[order], position[order]
    before = previous_smaller(place)
    behind = len(order) - 1 - previous_smaller(place[::-1])[::-1]
    equal = (before >= 0) & (ranked[before] == ranked)
    equal |= (behind < len(order)) & (ranked[np.minimum(behind, len(order) - 1)] == ranked)
    out = np.empty(len(order), bool)
    out[order] = equal
    return out


class FMIndex:
    """Counts and locates patterns in a sequence of positive integers by backward search.

    The Burrows-Wheeler transform is kept as a wavelet tree, level by level from the highest bit,
    so a rank takes one lookup for each bit. Every ``sample``-th position of the suffix array is kept.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.bits = max(1, int(text.max()).bit_length())
        self.before = np.append(0, np.bincount(text, minlength=2**self.bits).cumsum())
        self.zeros, level = [], self.last
        for b in reversed(range(self.bits)):
            bit = (level >> b) & 1
            self.zeros.append(np.append(0, np.cumsum(1 - bit)))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.kept = order % sample == 0
        self.place, self.sampled = np.cumsum(self.kept) - 1, order[self.kept]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands among the first ``end`` places of the transform."""
        start = np.zeros_like(end)
        for b, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (symbol >> b) & 1 == 1
            start, end = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, end))
        return end - start

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows of ``patterns`` occur, as (pattern, position) pairs."""
        which = np.flatnonzero((patterns < 2**self.bits).all(axis=1))
        low, high = np.zeros(len(which), "int64"), np.full(len(which), len(self.last))
        for column in reversed(range(patterns.shape[1])):
            c = patterns[which, column]
            low, high = self.before[c] + self.rank(c, low), self.before[c] + self.rank(c, high)
            some = high > low
            which, low, high = which[some], low[some], high[some]
        many = high - low
        rows = np.repeat(low - np.append(0, many.cumsum()[:-1]), many) + np.arange(many.sum())
        return np.repeat(which, many), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found, waiting, steps = np.empty(len(rows), "int64"), np.arange(len(rows)), 0
        while len(waiting):
            done = self.kept[rows]
            found[waiting[done]] = self.sampled[self.place[rows[done]]] + steps
            waiting, rows = waiting[~done], rows[~done]
            c = self.last[rows]
            rows, steps = self.before[c] + self.rank(c, rows), steps + 1
        return found
