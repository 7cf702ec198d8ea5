"""Gradient-boosted trees for yes/no decisions, small enough to send to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of one depth; node i has children 2i+1 and 2i+2."""

    feature: np.ndarray  # [tree, inner node]
    cut: np.ndarray  # [tree, inner node]; greater values go right
    value: np.ndarray  # [tree, leaf]
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.prior), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit trees to the gradients of the logistic loss, with cuts at quantiles of each feature."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    inner, share = 2**depth - 1, np.clip(y.mean(), 1e-3, 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    score, features, points, values = np.full(len(y), prior), [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for n in range(inner):
            own = node == n
            best, g, h = 1e-6, gradient[own], weight[own]
            total = g.sum() ** 2 / (h.sum() + 1)
            for f, c in enumerate(cuts):
                left_g = np.cumsum(np.bincount(binned[own, f], g, len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[own, f], h, len(c) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - total
                if len(gain) and gain.max() > best:
                    best, feature[n], cut[n] = gain.max(), f, c[gain.argmax()]
            node[own] = 2 * n + 1 + (x[own, feature[n]] > cut[n])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        score += value[leaf]
        features.append(feature), points.append(cut), values.append(value)
    return Trees(np.array(features), np.array(points), np.array(values), prior)
