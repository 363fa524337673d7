"""Histogram gradient-boosted trees for a yes/no label, in numpy.

Features are cut into at most 64 bins by quantiles; each tree grows level by
level from per-node histograms of gradients; finished trees are complete
binary trees stored as flat arrays, so scoring a batch is one gather per
level and tree. Training is meant for a bounded set of rows; scoring runs
inside Spark tasks with the arrays shipped along.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Flattened trees: node i of a tree has the children 2i+1 and 2i+2."""

    feature: np.ndarray    # (trees, inner nodes) int
    threshold: np.ndarray  # (trees, inner nodes) float: go right when the value is greater
    leaf: np.ndarray       # (trees, leaves) float
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.base)
        rows = np.arange(len(features))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(features), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += leaf[node - (leaf.size - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_splits(binned, node, gradient, hessian, nodes: int, smoothing: float):
    """Feature and bin with the largest gain for every node of one level."""
    best_gain = np.full(nodes, 1e-9)
    best_feature = np.zeros(nodes, dtype=np.int64)
    best_bin = np.full(nodes, BINS, dtype=np.int64)  # no value is above it: all rows go left
    for f in range(binned.shape[1]):
        cell = node * BINS + binned[:, f]
        g = np.bincount(cell, gradient, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        h = np.bincount(cell, hessian, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        g_all, h_all = g[:, -1:], h[:, -1:]
        gain = (g**2 / (h + smoothing) + (g_all - g)**2 / (h_all - h + smoothing)
                - g_all**2 / (h_all + smoothing))
        gain[(h < 1) | (h_all - h < 1)] = 0
        at = gain.argmax(axis=1)
        better = gain[np.arange(nodes), at] > best_gain
        best_gain[better] = gain[np.arange(nodes), at][better]
        best_feature[better], best_bin[better] = f, at[better]
    return best_feature, best_bin


def train(features: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 4,
          rate: float = 0.2, smoothing: float = 1.0) -> Trees:
    """Fit ``trees`` trees of ``depth`` levels. Without rows of both labels the score is constant."""
    label = np.asarray(label, dtype=float)
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                np.zeros((trees, inner + 1)), base)
    if len(label) == 0 or label.min() == label.max():
        return out
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in features.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)])
    raw = np.full(len(label), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, hessian = label - p, p * (1 - p)
        node = np.zeros(len(label), dtype=np.int64)
        for level in range(depth):
            first = 2**level - 1
            feature, at = _best_splits(binned, node, gradient, hessian, 2**level, smoothing)
            out.feature[t, first:2 * first + 1] = feature
            out.threshold[t, first:2 * first + 1] = [
                cuts[f][b] if b < len(cuts[f]) else np.inf for f, b in zip(feature, at)]
            node = 2 * node + (binned[np.arange(len(label)), feature[node]] > at[node])
        g, h = np.bincount(node, gradient, inner + 1), np.bincount(node, hessian, inner + 1)
        out.leaf[t] = rate * g / (h + smoothing)
        raw += out.leaf[t][node]
    return out
