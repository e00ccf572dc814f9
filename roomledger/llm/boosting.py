"""Gradient-boosted trees for small training sets, kept as flat node arrays.

A tree is a stretch of five parallel arrays, so that all rows walk down all
trees together, one level at a time.  A feature can be constrained: the
score then never falls (+1) or never rises (-1) as the feature grows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 80
DEPTH = 3
LEARNING_RATE = 0.15
BINS = 64
# Least sum of second derivatives on either side of a split, and what is added to it in a leaf's value.
MIN_WEIGHT = 2.0
SHRINK = 1.0


class Trees(NamedTuple):
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    low: np.ndarray
    """Next node where the feature is at most ``limit``; a leaf leads to itself."""
    high: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = np.where(x[rows, self.feature[node]] <= self.limit[node], self.low[node], self.high[node])
        return self.value[node].sum(axis=1)


def fit(x: np.ndarray, positive: np.ndarray, signs: list[int], trees: int = TREES) -> Trees:
    """Trees for the log odds of ``positive``; ``signs`` holds each feature's constraint, 0 for none."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="lower"))[:-1] for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    nodes: list[list] = []

    def grow(rows: np.ndarray, depth: int, least: float, most: float) -> int:
        step = lambda g, h: np.clip(g / (h + SHRINK), least, most)
        number = len(nodes)
        total_g, total_h = slope[rows].sum(), curve[rows].sum()
        here = step(total_g, total_h)
        nodes.append([0, np.inf, number, number, LEARNING_RATE * here])
        gain = lambda g, h, v: v * g - v * v * (h + SHRINK) / 2
        best, split = gain(total_g, total_h, here) + 1e-6, None
        for f, sign in enumerate(signs if depth else []):
            if not len(edges[f]):
                continue
            g = np.bincount(binned[f, rows], slope[rows], len(edges[f]) + 1).cumsum()[:-1]
            h = np.bincount(binned[f, rows], curve[rows], len(edges[f]) + 1).cumsum()[:-1]
            a, b = step(g, h), step(total_g - g, total_h - h)
            gains = np.where((h >= MIN_WEIGHT) & (total_h - h >= MIN_WEIGHT) & (sign * (b - a) >= 0),
                             gain(g, h, a) + gain(total_g - g, total_h - h, b), -np.inf)
            at = int(gains.argmax())
            if gains[at] > best:
                best, split = gains[at], (f, at, sign * (a[at] + b[at]) / 2 if sign else None)
        if split:
            f, at, middle = split
            below = binned[f, rows] <= at
            bounds = [(least, most)] * 2
            if signs[f]:
                middle *= signs[f]
                bounds = [(least, middle), (middle, most)][::signs[f]]
            low = grow(rows[below], depth - 1, *bounds[0])
            high = grow(rows[~below], depth - 1, *bounds[1])
            nodes[number] = [f, edges[f][at], low, high, 0.0]
        return number

    odds, roots = np.zeros(len(x)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = positive - chance, chance * (1 - chance)
        begin = len(nodes)
        roots.append(grow(np.arange(len(x)), DEPTH, -np.inf, np.inf))
        feature, limit, low, high, value = map(np.array, zip(*nodes[begin:]))
        odds += Trees(np.array([0]), feature, limit, low - begin, high - begin, value).log_odds(x)
    feature, limit, low, high, value = map(np.array, zip(*nodes))
    return Trees(np.array(roots), feature, limit.astype(float), low, high, value.astype(float))
