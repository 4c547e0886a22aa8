"""Gradient-boosted trees for two classes in numpy, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees as arrays of shape (tree, node); node i of a tree has the children 2i + 1 and 2i + 2.

    A row goes right where ``row[feature] > threshold``. Nodes that were not split send every row left.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees walked at once, level by level."""
        trees, depth = np.arange(len(self.leaf)), int(np.log2(self.leaf.shape[1] + 1)) if len(self.leaf) else 0
        total = np.full(len(rows), self.start)
        for at in range(0, len(rows), 4096):
            x = rows[at : at + 4096]
            node = np.zeros((len(x), len(trees)), int)
            for _ in range(depth - 1):
                right = np.take_along_axis(x, self.feature[trees, node], 1) > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total[at : at + 4096] += self.leaf[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
    smoothing: float = 2.0, least: int = 10,
) -> Trees:
    """Fit to ``labels`` (0 or 1). ``direction[f]`` is 1 or -1 where the probability may only rise or fall with feature f.

    Splits lie at quantiles. A split along a constrained feature must order its two values, and the
    middle between them bounds everything below either side, so the whole forest keeps the direction.
    """
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, nodes = np.full(len(rows), start), 2 ** (depth + 1) - 1
    forest = Trees(start, np.zeros((trees, nodes), int), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        members, bounds = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        for node in range(nodes):
            if node not in members:
                continue
            own, (low, high) = members.pop(node), bounds.pop(node)
            g, h = gradient[own], weight[own]
            value = np.clip(g.sum() / (h.sum() + smoothing), low, high)
            best = (1e-6, None)
            if node < nodes // 2 and len(own) >= 2 * least:
                for f, c in enumerate(cuts):
                    b = binned[own, f]
                    gl, hl, nl = (np.bincount(b, w, len(c) + 1).cumsum()[:-1] for w in (g, h, None))
                    gr, hr = g.sum() - gl, h.sum() - hl
                    left, right = (np.clip(x / (y + smoothing), low, high) for x, y in ((gl, hl), (gr, hr)))
                    gain = sum(2 * x * v - (y + smoothing) * v * v for x, y, v in ((gl, hl, left), (gr, hr, right)))
                    gain = gain - (2 * g.sum() * value - (h.sum() + smoothing) * value**2)
                    gain[(nl < least) | (len(own) - nl < least) | (direction[f] * (right - left) < 0)] = 0
                    if len(gain) and gain.max() > best[0]:
                        k = int(gain.argmax())
                        best = (gain[k], (f, k, left[k], right[k]))
            if best[1] is None:
                last = node  # all rows go left from here down to the lowest level
                while last < nodes // 2:
                    last = 2 * last + 1
                forest.leaf[t, last] = rate * value
                score[own] += rate * value
                continue
            f, k, left, right = best[1]
            forest.feature[t, node], forest.threshold[t, node] = f, cuts[f][k]
            goes_right, middle = binned[own, f] > k, (left + right) / 2
            members[2 * node + 1], members[2 * node + 2] = own[~goes_right], own[goes_right]
            bounds[2 * node + 1], bounds[2 * node + 2] = {
                0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))
            }[int(direction[f])]
    return forest
