"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take few random splits to isolate."""

from __future__ import annotations

import math

import numpy as np


def _expected_depth(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_rows` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


class IsolationForest:
    """An isolation forest with its trees stored in heap order.

    Node 1 is the root. Node n routes a row to 2n + 1 if its value exceeds the split threshold, and to 2n otherwise.
    Unsplit nodes have an infinite threshold, so all rows take the same number of steps and traversal is vectorized.
    """

    def __init__(self, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int):
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        self._height = max(subsample_size - 1, 1).bit_length()
        self._usual_path = max(_expected_depth(subsample_size), 1)
        self._feature = np.zeros((trees, 1 << self._height), np.int64)
        self._cut = np.full((trees, 1 << self._height), np.inf)
        self._path = np.zeros((trees, 2 << self._height))
        for tree in range(trees):
            self._grow(
                tree,
                sample[rng.choice(len(sample), subsample_size, replace=False)],
                rng,
            )

    def _grow(self, tree: int, sample: np.ndarray, rng: np.random.Generator) -> None:
        stack = [(1, sample)]
        while stack:
            node, rows = stack.pop()
            depth = node.bit_length() - 1
            varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if depth == self._height or not len(varying_features):
                self._path[tree, node << self._height - depth] = (
                    depth + _expected_depth(len(rows))
                )
                continue
            feature = self._feature[tree, node] = varying_features[
                rng.integers(len(varying_features))
            ]
            values = rows[:, feature]
            threshold = self._cut[tree, node] = rng.uniform(values.min(), values.max())
            stack += [
                (2 * node, rows[values <= threshold]),
                (2 * node + 1, rows[values > threshold]),
            ]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score from 0 to 1: about 0.5 or less for inliers, near 1 for very short paths."""
        trees = np.arange(len(self._cut))
        nodes = np.ones((len(rows), len(trees)), np.int64)
        for _ in range(self._height):
            values = np.take_along_axis(rows, self._feature[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self._cut[trees, nodes])
        return np.exp2(-self._path[trees, nodes].mean(axis=1) / self._usual_path)
