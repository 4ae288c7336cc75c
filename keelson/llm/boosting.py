"""Gradient-boosted regression trees for two classes, on small tables of features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of depth-limited trees over binned features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, l2: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.l2 = trees, depth, rate, bins, l2

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)[1:-1])) for column in x.T]
        binned = self._binned(x)
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        score, self.forest = np.full(len(y), self.base), []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.forest.append(tree)
            score += self._walk(tree, binned)
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return 1 / (1 + np.exp(-self.base - sum(self._walk(tree, binned) for tree in self.forest)))

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, x.T, strict=True)], axis=1)

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per level the feature and the highest bin that goes left at each node; last the leaf values."""
        node, levels = np.zeros(len(x), np.int64), []
        for level in range(self.depth):
            best = np.full(1 << level, 1e-9)
            feature, cut = np.zeros(1 << level, np.int64), np.full(1 << level, self.bins)
            for f in range(x.shape[1]):
                cell = node * self.bins + x[:, f]
                g, h = (np.bincount(cell, w, self.bins << level).reshape(-1, self.bins).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + self.l2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.l2) - g[:, -1:] ** 2 / (h[:, -1:] + self.l2)
                at = gain.argmax(1)
                value = gain[np.arange(len(at)), at]
                better = value > best
                best[better], feature[better], cut[better] = value[better], f, at[better]
            levels.append((feature, cut))
            node = 2 * node + (x[np.arange(len(x)), feature[node]] > cut[node])
        g, h = (np.bincount(node, w, 1 << self.depth) for w in (slope, curve))
        return [*levels, self.rate * g / (h + self.l2)]

    def _walk(self, tree: list, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for feature, cut in tree[:-1]:
            node = 2 * node + (x[np.arange(len(x)), feature[node]] > cut[node])
        return tree[-1][node]
