"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into at most ``BINS`` bins, so finding a split means adding up
gradients by bin. All trees have the same depth and are stored as flat arrays with
the children of node ``i`` at ``2i + 1`` and ``2i + 2``; scoring walks all trees
of a batch at once, one array operation a level.
"""

from __future__ import annotations

import numpy as np

BINS = 64


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smooth: float = 1.0
) -> dict[str, np.ndarray]:
    """A model of the chance that ``y`` (0 or 1) is 1, for float rows ``x``.

    Without rows the chance is one half everywhere. A node with nothing to gain sends
    all rows to its left child. The same rows in the same order give the same model.
    """
    inner = 2**depth - 1
    model = {
        "base": np.array(0.0),
        "feature": np.zeros((trees, inner), np.int32),
        "border": np.full((trees, inner), np.inf, np.float32),
        "leaf": np.zeros((trees, inner + 1)),
    }
    if not len(y):
        return model
    chance = (y.sum() + 0.5) / (len(y) + 1)
    model["base"] = np.log(chance / (1 - chance))
    x = x.astype(np.float32)
    borders = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(b, c, "left") for b, c in zip(borders, x.T)])
    score = np.full(len(y), float(model["base"]))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = node - first
            best = np.full(width, 1e-6)
            whole_slope = np.bincount(place, slope, width)
            whole_bend = np.bincount(place, bend, width)
            for f, edges in enumerate(borders):
                cell = place * BINS + binned[f]
                left_slope = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                left_bend = np.bincount(cell, bend, width * BINS).reshape(width, BINS).cumsum(1)
                right_slope, right_bend = whole_slope[:, None] - left_slope, whole_bend[:, None] - left_bend
                gain = (
                    left_slope**2 / (left_bend + smooth)
                    + right_slope**2 / (right_bend + smooth)
                    - (whole_slope**2 / (whole_bend + smooth))[:, None]
                )[:, : len(edges)]
                cut = gain.argmax(1)
                won = gain[np.arange(width), cut] > best
                best[won] = gain[np.arange(width), cut][won]
                model["feature"][t, first : first + width][won] = f
                model["border"][t, first : first + width][won] = edges[cut[won]]
            go_right = x[np.arange(len(y)), model["feature"][t, node]] > model["border"][t, node]
            node = 2 * node + 1 + go_right
        leaf = node - inner
        step = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + smooth)
        model["leaf"][t] = rate * step
        score += model["leaf"][t, leaf]
    return model


def predict(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The chance of class 1 for each row of ``x``."""
    x = x.astype(np.float32)
    trees, inner = model["feature"].shape
    tree, row = np.arange(trees)[None, :], np.arange(len(x))[:, None]
    node = np.zeros((len(x), trees), np.int64)
    while inner:
        node = 2 * node + 1 + (x[row, model["feature"][tree, node]] > model["border"][tree, node])
        inner //= 2
    score = float(model["base"]) + model["leaf"][tree, node - model["feature"].shape[1]].sum(1)
    return 1 / (1 + np.exp(-score))
