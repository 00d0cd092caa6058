"""Gradient-boosted trees over binned features, stored as flat arrays.

All trees are complete binary trees of one depth in heap order, so a batch of
rows descends all trees at once with array indexing only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of x."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        inner = self.feature.shape[1]
        rows = np.arange(len(x))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        raw = self.base + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-raw))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
                      rate: float = 0.1, least_weight: float = 3.0, ridge: float = 2.0) -> BoostedTrees:
    """Fit trees to the logistic loss by histograms of gradients per bin.

    One class only, or no rows, gives a constant model.
    """
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(feature, threshold, leaf, base)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], axis=1)
    raw = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count, first = 2 ** level, 2 ** level - 1
            best = np.full(count, 1e-6)
            choice = np.zeros((count, 2), np.int64)
            for f in range(width):
                if not len(cuts[f]):
                    continue
                place = (node - first) * bins + binned[:, f]
                g = np.bincount(place, gradient, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(place, weight, count * bins).reshape(count, bins).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + ridge) + rest_g ** 2 / (rest_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[(h < least_weight) | (rest_h < least_weight)] = -np.inf
                gain[:, len(cuts[f]):] = -np.inf
                top = gain.argmax(axis=1)
                won = gain[np.arange(count), top]
                better = won > best
                best[better] = won[better]
                choice[better] = np.stack([np.full(count, f), top], axis=1)[better]
                for k in np.flatnonzero(better):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][top[k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        place = node - inner
        g, h = np.bincount(place, gradient, leaves), np.bincount(place, weight, leaves)
        leaf[t] = -rate * g / (h + ridge)
        raw += leaf[t, place]
    return BoostedTrees(feature, threshold, leaf, base)
