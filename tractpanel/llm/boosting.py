"""Gradient-boosted trees for the distinct rows of labelled data and their numbers: small, fitted in memory and sent to the workers."""

from __future__ import annotations

import numpy as np

#: A tree of depth 2 as arrays: three splits (feature and limit; root, left, right) and four leaf values.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, least: float = 1.0) -> tuple[int, float]:
    """The feature and limit (go left if not above) that explain the gradients best; feature 0 at infinity if none does."""
    best, feature, limit = gradient.sum() ** 2 / (weight.sum() + 1), 0, np.inf
    for f in range(x.shape[1]):
        values, place = np.unique(x[:, f], return_inverse=True)
        g, w = (np.cumsum(np.bincount(place, a, len(values)))[:-1] for a in (gradient, weight))
        g_rest, w_rest = gradient.sum() - g, weight.sum() - w
        gain = np.where((w >= least) & (w_rest >= least), g * g / (w + 1) + g_rest * g_rest / (w_rest + 1), 0)
        if len(gain) and gain.max() > best + 1e-9:
            at = gain.argmax()
            best, feature, limit = gain[at], f, (values[at] + values[at + 1]) / 2
    return feature, limit


def leaf_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    features, limits, _ = tree
    right = x[:, features[0]] > limits[0]
    child = 1 + right
    return 2 * right + (x[np.arange(len(x)), features[child]] > limits[child])


class BoostedTrees:
    """Trees that each correct the ones before them; :meth:`score` gives a probability.

    ``counts`` tells how often each row occurs, once by default.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, counts: np.ndarray | float = 1.0, trees: int = 60, rate: float = 0.3) -> None:
        self.trees: list[Tree] = []
        total = np.zeros(len(x))
        for _ in range(trees if len(x) else 0):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = counts * (y - p), counts * p * (1 - p)
            splits = [best_split(x, gradient, weight, 1e-3)]
            right = x[:, splits[0][0]] > splits[0][1]
            splits += [best_split(x[side], gradient[side], weight[side], 1e-3) if side.any() else (0, np.inf) for side in (~right, right)]
            tree = np.array([f for f, _ in splits]), np.array([s for _, s in splits]), np.zeros(4)
            leaf = leaf_of(tree, x)
            tree[2][:] = rate * np.clip(np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1e-2), -4, 4)
            total += tree[2][leaf]
            self.trees.append(tree)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = sum((tree[2][leaf_of(tree, x)] for tree in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))
