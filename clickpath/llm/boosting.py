"""Gradient-boosted trees over a few numeric features, for models that are applied inside tasks."""

from __future__ import annotations

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.2
CUTS = 24  # split points tried per feature
LEAST_WEIGHT = 5.0


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray], depth: int):
    """A tree as nested ``(feature, cut, low, high)``, or a leaf's value."""
    g, h = slope.sum(), curve.sum()
    best, gain = None, 1e-6
    for f, points in enumerate(cuts if depth else []):
        low = x[:, f, None] <= points
        gl, hl = slope @ low, curve @ low
        gains = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
        gains[(weight @ low < LEAST_WEIGHT) | (weight @ ~low < LEAST_WEIGHT)] = 0
        if len(points) and gains.max() > gain:
            gain, best = gains.max(), (f, float(points[gains.argmax()]))
    if best is None:
        return float(-RATE * g / (h + 1))
    low = x[:, best[0]] <= best[1]
    return (*best, *(_grow(x[k], slope[k], curve[k], weight[k], cuts, depth - 1) for k in (low, ~low)))


def _values(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, _values(low, x), _values(high, x))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list:
    """Trees for the log-odds of ``y`` (0 or 1); ``weight`` tells how often each row occurs."""
    points = np.linspace(0, 1, CUTS)
    cuts = [np.unique(np.quantile(column, points, weights=weight, method="inverted_cdf"))[:-1] for column in x.T]
    trees, z = [], np.zeros(len(x))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-z))
        trees.append(_grow(x, weight * (p - y), weight * p * (1 - p), weight, cuts, DEPTH))
        z += _values(trees[-1], x)
    return trees


def predict(trees: list, x: np.ndarray) -> np.ndarray:
    """The probability of class 1."""
    return 1 / (1 + np.exp(-sum((_values(t, x) for t in trees), np.zeros(len(x)))))
