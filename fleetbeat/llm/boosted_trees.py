"""Small gradient-boosted trees for a bounded training sample, in numpy.

Trees are complete binary trees of one depth, kept as flat node arrays (feature,
threshold, leaf value), so a batch of rows walks a tree with one array step per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray  # (trees, nodes): node i has the children 2i+1 and 2i+2
    threshold: np.ndarray  # (trees, nodes): values above it go right
    leaf: np.ndarray  # (trees, leaves): log-odds, learning rate included
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, line = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(rows), np.int64)
            while len(at) and at[0] < len(feature):
                at = 2 * at + 1 + (rows[line, feature[at]] > threshold[at])
            total += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-total))


def train_trees(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
                bins: int = 48, rate: float = 0.2, ridge: float = 1.0, least: int = 20) -> Trees:
    """Boosts trees on the log loss. ``monotone`` has for each feature -1 (more of it never
    raises the probability), 1 (never lowers it) or 0 (free).

    A split on a constrained feature must order its sides' values the right way, and all
    values below it are kept on their own side of the midpoint, so whole trees are monotone.
    """
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], 1)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    score, inner = np.full(len(rows), base), 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for n in range(inner):
            own = np.flatnonzero(node == n)
            best = (1e-6, None)
            g, h = slope[own].sum(), curve[own].sum()
            for f, cut in enumerate(cuts):
                if not len(cut) or len(own) < 2 * least:
                    continue
                gl, hl, nl = (np.bincount(binned[own, f], weights=w, minlength=len(cut) + 1).cumsum()[:-1]
                              for w in (slope[own], curve[own], None))
                left = np.clip(gl / (hl + ridge), low[n], high[n])
                right = np.clip((g - gl) / (h - hl + ridge), low[n], high[n])
                worth = lambda v, g, h: v * g - 0.5 * (h + ridge) * v * v
                whole = np.clip(g / (h + ridge), low[n], high[n])
                gain = worth(left, gl, hl) + worth(right, g - gl, h - hl) - worth(whole, g, h)
                gain[(nl < least) | (len(own) - nl < least) | (monotone[f] * (right - left) < 0)] = -1
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    best = (gain[i], (f, i, left[i], right[i]))
            low[2 * n + 1:2 * n + 3], high[2 * n + 1:2 * n + 3] = low[n], high[n]
            if best[1]:
                f, i, left, right = best[1]
                feature[t, n], threshold[t, n] = f, cuts[f][i]
                middle = (left + right) / 2
                if monotone[f] > 0:
                    high[2 * n + 1], low[2 * n + 2] = middle, middle
                elif monotone[f] < 0:
                    low[2 * n + 1], high[2 * n + 2] = middle, middle
            node[own] = 2 * n + 1 + (rows[own, feature[t, n]] > threshold[t, n])
        for i in range(inner + 1):
            own = node == inner + i
            if own.any():
                value = np.clip(slope[own].sum() / (curve[own].sum() + ridge), low[inner + i], high[inner + i])
                leaf[t, i] = rate * value
                score[own] += leaf[t, i]
    return Trees(feature, threshold, leaf, base)
