"""Squared-error gradient-boosted trees on histograms, for several small training sets at once.

All models (folds of one market, for example) share a feature matrix and differ in the rows they
learn from. The rows of all models are laid end to end, so each tree level takes one count of
values per model, node, feature and bin. A missing value goes to the side of a split where it
lowers the error more. Predictions for rows without weight come from the same pass, after each
tree, so one long fit also scores all shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BINS = 64
#: Added to the row count of a leaf; small leaves thus move predictions less.
SHRINK = 1.0


@dataclass(frozen=True)
class GbtParams:
    """One point of the boosted-tree grid."""
    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0


@dataclass
class Trees:
    """Complete binary trees; the children of node i are 2 i + 1 and 2 i + 2.

    ``feature`` is -1 where a node was not split, and all its rows go left. ``value`` has one
    entry per leaf. The first axis of the arrays counts trees, the second nodes.
    """
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One prediction per row of the feature matrix, in which NaN is missing."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, missing_left, value in zip(self.feature, self.threshold, self.missing_left, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                own = feature[node]
                seen = x[rows, own]
                right = np.where(np.isnan(seen), ~missing_left[node], seen > threshold[node]) & (own >= 0)
                node = 2 * node + 1 + right
            total += value[node - inner]
        return total


class Booster:
    """Fits one model per row of ``weight``, which tells the rows of ``x`` that it learns from (1) or not (0)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
        self.models, self.rows = weight.shape
        self.features = x.shape[1]
        self.weight = weight.astype(np.float64)
        self.y = y
        self.scale = float(np.sum((y - y.mean()) ** 2)) or 1.0
        self.edges = [[self._edges(column[own > 0]) for column in x.T] for own in weight]
        binned = np.empty((self.models, self.rows, self.features), np.int64)
        for k, own in enumerate(self.edges):
            for f, edges in enumerate(own):
                binned[k, :, f] = np.where(np.isnan(x[:, f]), 0, 1 + np.searchsorted(edges, x[:, f]))
        self.binned = binned.reshape(-1, self.features)

    @staticmethod
    def _edges(values: np.ndarray) -> np.ndarray:
        """At most ``BINS`` - 1 cuts midway between neighbouring values, then infinity, which parts all values from the missing ones."""
        known = np.unique(values[~np.isnan(values)])
        if len(known) > BINS:
            known = np.unique(np.quantile(values[~np.isnan(values)], np.linspace(0, 1, BINS), method="nearest"))
        return np.r_[(known[1:] + known[:-1]) / 2, np.full(BINS - max(1, len(known)), np.inf)]

    def _splits(self, node: np.ndarray, nodes: int, columns: np.ndarray, weight: np.ndarray, pull: np.ndarray):
        """Per node the best feature (-1 for none), bin and side of missing values."""
        width = len(columns) * (BINS + 1)
        cell = (self.binned[:, columns] + np.arange(len(columns)) * (BINS + 1) + node[:, None] * width)[weight > 0]
        shape = (nodes, len(columns), BINS + 1)
        count = np.bincount(cell.ravel(), minlength=nodes * width).reshape(shape).astype(np.float64)
        total = np.bincount(cell.ravel(), np.repeat(pull[weight > 0], len(columns)), nodes * width).reshape(shape)
        n, s = count.sum(axis=2, keepdims=True), total.sum(axis=2, keepdims=True)
        left_n, left_s = np.cumsum(count[:, :, 1:], axis=2)[..., :-1], np.cumsum(total[:, :, 1:], axis=2)[..., :-1]
        gains = []
        for missing in (1, 0):
            a, b = left_n + missing * count[:, :, :1], left_s + missing * total[:, :, :1]
            gain = b ** 2 / (a + SHRINK) + (s - b) ** 2 / (n - a + SHRINK)
            gains.append(np.where((a > 0) & (a < n), gain, -np.inf))
        # Rounded, so that of equal splits the first wins, whatever the order in which sums were formed.
        gain = np.round(np.stack(gains, axis=3).reshape(nodes, -1) / self.scale, 11)
        best = gain.argmax(axis=1)
        better = gain[np.arange(nodes), best] > (s ** 2 / (n + SHRINK))[:, 0, 0] / self.scale + 1e-11
        place, missing_right = np.divmod(best, 2)
        feature, cut = np.divmod(place, BINS - 1)
        return np.where(better, columns[feature], -1), cut + 1, missing_right == 0

    def fit(self, params: GbtParams, seed: int) -> Iterator[tuple[np.ndarray, list[tuple]]]:
        """After each tree, the predictions (model, row) and each model's tree as the parts of :class:`Trees`."""
        rng = np.random.default_rng(seed)
        learned = self.weight.ravel() > 0
        model = np.repeat(np.arange(self.models), self.rows)
        self.base = (self.weight @ self.y) / np.maximum(self.weight.sum(axis=1), 1)
        guess = self.base[model]
        y, every = np.tile(self.y, self.models), np.arange(len(model))
        inner = 2 ** params.max_depth - 1
        for _ in range(params.n_estimators):
            weight = learned & (rng.random(len(model)) < params.subsample) if params.subsample < 1 else learned
            columns = np.sort(rng.permutation(self.features)[:max(1, round(params.colsample_bytree * self.features))])
            pull = y - guess
            feature, threshold = np.full((self.models, inner), -1), np.zeros((self.models, inner))
            missing_left = np.ones((self.models, inner), bool)
            node = model
            for level in range(params.max_depth):
                size = 2 ** level
                own, cut, missing = self._splits(node, self.models * size, columns, weight, pull)
                seen = self.binned[every, own[node]]
                right = np.where(seen == 0, ~missing[node], seen > cut[node]) & (own[node] >= 0)
                node = 2 * node + right
                part = slice(size - 1, 2 * size - 1)
                feature[:, part], missing_left[:, part] = own.reshape(-1, size), missing.reshape(-1, size)
                threshold[:, part] = [[self.edges[k][f][c - 1] if f >= 0 else 0.0 for f, c in zip(fs, cs)]
                                      for k, (fs, cs) in enumerate(zip(own.reshape(-1, size), cut.reshape(-1, size)))]
            leaves = self.models * (inner + 1)
            value = params.learning_rate * np.bincount(node[weight], pull[weight], leaves) / (np.bincount(node[weight], minlength=leaves) + SHRINK)
            guess = guess + value[node]
            yield guess.reshape(self.models, -1), list(zip(feature, threshold, missing_left, value.reshape(self.models, -1)))


def fit_trees(x: np.ndarray, y: np.ndarray, params: GbtParams, seed: int) -> Trees:
    """One model that learns from all rows."""
    booster = Booster(x, y, np.ones((1, len(y))))
    parts = [trees[0] for _, trees in booster.fit(params, seed)]
    return Trees(float(booster.base[0]), *map(np.array, zip(*parts)))
