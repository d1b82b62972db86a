"""Gradient-boosted regression trees for two classes, on small feature tables."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete trees of one depth, level by level: the feature and limit of each inner node, and the leaves' values."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Log-odds of each row."""
    total, rows = np.full(len(x), forest.start), np.arange(len(x))
    for feature, limit, leaf in zip(forest.feature, forest.limit, forest.leaf):
        node = np.zeros(len(x), np.int64)
        while node.size and node[0] < len(feature):
            node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
        total += leaf[node - len(feature)]
    return total


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 24) -> Forest:
    """Boost logistic loss; each split is the best of ``bins`` quantiles per feature."""
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(l, column, side="left") for l, column in zip(limits, x.T)], axis=1)
    width, n_features, inner = bins + 1, x.shape[1], 2 ** depth - 1
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, made = np.full(len(x), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, p * (1 - p)
        feature, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * n_features + np.arange(n_features)) * width + binned
            sums = [np.bincount(place.ravel(), np.repeat(v, n_features), count * n_features * width)
                    .reshape(count, n_features, width).cumsum(axis=2) for v in (gradient, curve)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            for k in range(count):
                f, b = np.unravel_index(gain[k].argmax(), gain[k].shape)
                if gain[k, f, b] > 1e-6 and b < len(limits[f]):
                    feature[first + k], limit[first + k] = f, limits[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        leaf = rate * np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + 1)
        score += leaf[node - inner]
        made.append((feature, limit, leaf))
    return Forest(start, *map(np.stack, zip(*made)))
