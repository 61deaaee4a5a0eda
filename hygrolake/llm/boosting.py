"""Gradient-boosted decision trees for yes-or-no labels, small enough to send to every task."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of one fixed depth, each fitted to the gradient of the logistic loss of those before it."""

    def __init__(self, depth: int = 4, rounds: int = 60, rate: float = 0.2, smoothing: float = 1.0):
        self.depth, self.rounds, self.rate, self.smoothing = depth, rounds, rate, smoothing
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
        score = np.zeros(len(rows))
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, edges, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            score += self._apply(tree, rows)
        return self

    def _grow(self, binned: np.ndarray, edges: list, slope: np.ndarray, weight: np.ndarray) -> tuple:
        inner = 2**self.depth - 1
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-9)
            cut = np.full(count, BINS)
            for f, own in enumerate(edges):
                place = (node - first) * (BINS + 1) + binned[:, f]
                g, h = (np.bincount(place, w, count * (BINS + 1)).reshape(count, -1).cumsum(1) for w in (slope, weight))
                left = g**2 / (h + self.smoothing)
                right = (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smoothing)
                gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + self.smoothing))[:, : len(own)]
                at = gain.argmax(1)
                for i in np.flatnonzero(gain[np.arange(count), at] > best):
                    best[i], cut[i], feature[first + i], limit[first + i] = gain[i, at[i]], at[i], f, own[at[i]]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node - first])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, weight))
        return feature, limit, self.rate * g / (h + self.smoothing)

    def _apply(self, tree: tuple, rows: np.ndarray) -> np.ndarray:
        feature, limit, leaf = tree
        node = np.zeros(len(rows), np.int64)
        every = np.arange(len(rows))
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
        return leaf[node - len(feature)]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of a yes for every row."""
        return sum((self._apply(tree, rows) for tree in self.trees), np.zeros(len(rows)))
