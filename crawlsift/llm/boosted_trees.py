"""Gradient-boosted trees over binned features, for a small training set in memory.

Trees are complete and of one depth, so a whole model is three arrays. Rows walk down
all trees together: one array operation for each tree and level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``above`` have a row per tree and a column per inner node; ``value`` a column per leaf."""

    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, above, value in zip(self.feature, self.above, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_split(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[int, int]:
    """(feature, bin) whose cut after the bin lowers the loss most; the last bin, if none does."""
    best, found = 1e-9, (0, _BINS - 1)
    whole = gradient.sum() ** 2 / (weight.sum() + smooth)
    for f in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, f], gradient, _BINS))
        h = np.cumsum(np.bincount(binned[:, f], weight, _BINS))
        gain = g**2 / (h + smooth) + (g[-1] - g) ** 2 / (h[-1] - h + smooth) - whole
        cut = int(np.argmax(gain[:-1]))
        if gain[cut] > best:
            best, found = gain[cut], (f, cut)
    return found


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 2.0
) -> Trees:
    """Fit to features ``x`` (rows by features) and labels ``y`` (0 or 1); without rows, every score is 0.5."""
    inner = (1 << depth) - 1
    feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not len(x):
        return Trees(feature, above, value, 0.0)
    edges = np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(x.shape[1])], axis=1)
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(x), np.int64)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            f, cut = _best_split(binned[rows], gradient[rows], weight[rows], smooth) if len(rows) else (0, _BINS - 1)
            feature[t, k] = f
            if cut < _BINS - 1:
                above[t, k] = edges[cut, f]
            node[rows] = 2 * k + 1 + (binned[rows, f] > cut)
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smooth)
        total += value[t][leaf]
    return Trees(feature, above, value, start)
