"""Gradient-boosted regression trees for a yes-or-no target, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth. ``features`` and ``limits`` hold their inner nodes level by level."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, bins: int = 48) -> BoostedTrees:
        """Fits the log-odds of ``y`` (0 or 1): each tree takes a Newton step on the logistic loss."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        cells = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
        base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        score = np.full(len(y), base)
        features, limits, leaves = np.zeros((trees, 2**depth - 1), dtype=np.int64), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth))
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p) + 1e-9
            at = np.zeros(len(y), dtype=np.int64)
            for level in range(depth):
                n, first = 2**level, 2**level - 1
                best = np.full(n, 1e-6)
                for f, cuts in enumerate(edges):
                    if not len(cuts):
                        continue
                    place = at * bins + cells[:, f]
                    g, h = (np.bincount(place, v, n * bins).reshape(n, bins) for v in (gradient, weight))
                    left_g, left_h = np.cumsum(g, 1)[:, : len(cuts)], np.cumsum(h, 1)[:, : len(cuts)]
                    all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                    gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                    cut = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(n), cut] > best)
                    best[better] = gain[better, cut[better]]
                    features[t, first + better], limits[t, first + better] = f, cuts[cut[better]]
                at = 2 * at + (x[np.arange(len(y)), features[t, first + at]] > limits[t, first + at])
            leaves[t] = rate * np.bincount(at, gradient, 2**depth) / (np.bincount(at, weight, 2**depth) + 1)
            score += leaves[t, at]
        return cls(base, features, limits, leaves)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            while len(x) and at[0] < len(features):
                at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
            score += leaves[at - len(features)] if len(x) else 0
        return score
