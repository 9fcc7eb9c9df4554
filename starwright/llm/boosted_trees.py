"""Histogram gradient-boosted trees in numpy, for two classes.

Values become numbers of quantile bins. A level of a tree sums gradients by node
and bin and splits every node at its best bin. Trees are complete, so all of
them fit into three arrays, and rows walk down all nodes of a level at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    start: float
    feature: np.ndarray  # (trees, nodes)
    limit: np.ndarray  # (trees, nodes): larger values go right
    leaf: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        nodes = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < nodes:
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            total += leaf[at - nodes]
        return 1 / (1 + np.exp(-total))


def train(
    rows: np.ndarray, classes: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Fits trees to ``classes`` of 0 and 1. Without rows every score is a half, with one class near that class."""
    count, width = rows.shape
    share = (classes.sum() + 0.5) / (count + 1)
    start = float(np.log(share / (1 - share)))
    nodes = 2**depth - 1
    feature = np.zeros((trees, nodes), dtype=np.int64)
    limit = np.full((trees, nodes), np.inf)
    leaf = np.zeros((trees, nodes + 1))
    if not 0 < classes.sum() < count:
        return Trees(start, feature, limit, leaf)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)])
    total = np.full(count, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = classes - chance, chance * (1 - chance)
        at = np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, here = 2**level - 1, 2**level
            best = np.full(here, 1e-9)
            place = np.zeros((here, 2), dtype=np.int64)
            for f in range(width):
                key = (at - first) * bins + binned[f]
                g = np.bincount(key, gradient, here * bins).reshape(here, bins)
                h = np.bincount(key, weight, here * bins).reshape(here, bins)
                left, heavy = g.cumsum(axis=1), h.cumsum(axis=1)
                all_g, all_h = left[:, -1:], heavy[:, -1:]
                gain = left**2 / (heavy + ridge) + (all_g - left) ** 2 / (all_h - heavy + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(edges[f])]
                if gain.shape[1]:
                    cut = gain.argmax(axis=1)
                    top = gain[np.arange(here), cut]
                    better = top > best
                    best[better] = top[better]
                    place[better] = np.stack([np.full(here, f), cut], axis=1)[better]
            for node in np.flatnonzero(best > 1e-9):
                f, cut = place[node]
                feature[tree, first + node], limit[tree, first + node] = f, edges[f][cut]
            at = 2 * at + 1 + (rows[np.arange(count), feature[tree, at]] > limit[tree, at])
        g = np.bincount(at - nodes, gradient, nodes + 1)
        h = np.bincount(at - nodes, weight, nodes + 1)
        leaf[tree] = rate * g / (h + ridge)
        total += leaf[tree, at - nodes]
    return Trees(start, feature, limit, leaf)
