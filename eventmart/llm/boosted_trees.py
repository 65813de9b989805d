"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """All trees of a model, each a complete binary tree of the same depth stored by level.

    Node ``i`` of a tree has its children at ``2i + 1`` and ``2i + 2``; a row goes to the second
    one if its ``feature`` exceeds ``threshold``. ``leaf`` holds the last level's values.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all trees are walked at once, level by level."""
        count, inner = self.feature.shape
        trees = np.arange(count)
        node = np.zeros((len(rows), count), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[trees, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        penalty: float = 5.0, least: float = 1.0) -> Trees:
    """Fit ``trees`` trees to logistic loss.

    Features are cut into ``BINS`` bins by their quantiles, so a level needs one histogram of
    gradients per feature instead of sorted rows. ``penalty`` shrinks leaves with few rows and
    ``least`` is the least curvature (about four rows of doubt) that a side of a split needs.
    Without rows, or with one label only, the model scores every row alike.
    """
    count, width = rows.shape
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (count + 2)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not count or labels.min() == labels.max():
        return model
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    cells = binned + np.arange(width) * BINS
    margin = np.full(count, model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            nodes = 2**level
            local = node - (nodes - 1)
            where = (local[:, None] * width * BINS + cells).ravel()
            g, h = (np.bincount(where, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for x in (slope, curve))
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + penalty) + (g_all - g)**2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            gain[(h < least) | (h_all - h < least)] = 0
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            found = gain[np.arange(nodes), best] > 1e-9
            at = slice(nodes - 1, 2 * nodes - 1)
            model.feature[tree, at] = feature
            model.threshold[tree, at] = np.where(found, edges[cut, feature], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), feature[local]] > model.threshold[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.leaf[tree] = rate * g / (h + penalty)
        margin += model.leaf[tree, leaf]
    return model
