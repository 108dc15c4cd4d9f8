"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math

import numpy as np


class IsolationForest:
    """An ensemble of ``n_trees`` random trees, each fitted on up to ``max_samples`` sampled points.

    Each tree is stored as a complete binary tree in heap order. A node without a split sends every
    point left, so all points reach the last level together, where their path lengths are looked up.
    """

    def __init__(
        self, points: np.ndarray, n_trees: int, max_samples: int, seed: int = 0
    ):
        self._size = min(max_samples, len(points))
        self._depth = math.ceil(math.log2(max(self._size, 2)))
        self._features = np.zeros((n_trees, 1 << self._depth), np.intp)
        self._cuts = np.full(self._features.shape, np.inf)
        self._path_lengths = np.zeros(self._features.shape)
        rng = np.random.default_rng(seed)
        for tree in range(n_trees):
            self._grow(
                tree, 1, points[rng.choice(len(points), self._size, replace=False)], rng
            )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores from 0 (normal) to 1 (anomalous), or 0.5 if the sample size is below 2."""
        if self._size < 2:
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self._features, self._cuts, self._path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(self._depth):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - len(path_lengths)]
        return 2 ** -(
            total_path_length / len(self._cuts) / _expected_path_length(self._size)
        )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._depth or not len(splittable_features):
            leaf = (node << (self._depth - depth)) - (1 << self._depth)
            self._path_lengths[tree, leaf] = depth + _expected_path_length(len(points))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._features[tree, node], self._cuts[tree, node] = feature, threshold
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)


def _expected_path_length(size: int) -> float:
    """Return the average number of additional splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
