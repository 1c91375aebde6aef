"""Gradient-boosted trees on histograms, kept as flat arrays that numpy walks for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth: node i has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        inner, total = self.feature.shape[1], np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def midpoints(values: np.ndarray, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` thresholds, each halfway between two neighbouring quantiles, so none touches a value."""
    found = np.unique(np.quantile(values, np.linspace(0, 1, parts), method="nearest"))
    return (found[1:] + found[:-1]) / 2


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 5
) -> Forest:
    """Fit logistic loss.  Each level sums gradients by (node, bin) once per feature and takes the best cut of each node."""
    mean = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    base, inner = float(np.log(mean / (1 - mean))), 2**depth - 1
    if not len(labels) or labels.min() == labels.max():
        return Forest(base, *[np.zeros((0, n)) for n in (inner, inner, inner + 1)])
    cuts = [midpoints(column, bins) for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)])
    score = np.full(len(labels), base)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best, split = np.full(width, 1e-6), np.full(width, bins)
            for f in range(rows.shape[1]):
                place = (node - first) * bins + binned[:, f]
                g, h, n = (
                    np.cumsum(np.bincount(place, w, width * bins).reshape(width, bins), axis=1) for w in (slope, bend, None)
                )
                rest_g, rest_h, rest_n = g[:, -1:] - g, h[:, -1:] - h, n[:, -1:] - n
                gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(n < least) | (rest_n < least)] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best = np.where(better, gain[np.arange(width), at], best)
                split = np.where(better, at, split)
                feature[first : first + width][better] = f
            for i in np.flatnonzero(split < bins):
                threshold[first + i] = cuts[feature[first + i]][split[i]]
            right = rows[np.arange(len(rows)), feature[node]] > threshold[node]
            node = 2 * node + 1 + right
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Forest(base, np.array(features), np.array(thresholds), np.array(values))
