"""Gradient-boosted trees for two classes, small enough to learn on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: a feature and a threshold per inner node."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit each tree to the gradient of the log loss, splitting where it gains most."""
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
    start = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    scores, inner = np.full(len(rows), start), (1 << depth) - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds, leaves = np.full((trees, inner), np.inf), np.zeros((trees, 1 << depth))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, curve, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-3)
            for f in range(rows.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                at = gain[:, :-1].argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best = np.where(better, gain[np.arange(width), at], best)
                features[tree, first : first + width][better] = f
                thresholds[tree, first : first + width][better] = cuts[at[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, curve, 1 << depth) + 1)
        scores += leaves[tree][leaf]
    return BoostedTrees(features, thresholds, leaves, start)
