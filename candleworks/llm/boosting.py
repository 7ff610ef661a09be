"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Nodes without a split have
    an infinite threshold, so all paths have equal depth and traversal is vectorized over samples and trees.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Trains a ``Forest`` by Newton boosting on the logistic loss, with per-tree feature subsampling."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.25
    l2: float = 1.0
    min_leaf_weight: float = 0.2
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 labels. If the training set is empty, the forest always predicts 0.5."""
        num_internal_nodes = 2**self.depth - 1
        forest = Forest(
            bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.trees, num_internal_nodes), np.int64),
            thresholds=np.full((self.trees, num_internal_nodes), np.inf),
            leaves=np.zeros((self.trees, num_internal_nodes + 1)),
        )
        if not len(samples):
            return forest
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        rng = np.random.default_rng(self.seed)
        margins = np.full(len(samples), forest.bias)
        for tree in range(self.trees):
            feature_subset = rng.permutation(len(edges))[
                : max(1, round(self.feature_share * len(edges)))
            ]
            probabilities = _sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            node = np.zeros(len(samples), np.int64)
            for level in range(self.depth):
                subset_idx, last_left_bin = self._best_splits(
                    binned[feature_subset], node, 2**level, gradients, hessians
                )
                feature = feature_subset[subset_idx]
                nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                forest.features[tree, nodes], forest.thresholds[tree, nodes] = (
                    feature,
                    edges[feature, last_left_bin],
                )
                node = 2 * node + (
                    binned[feature[node], np.arange(len(samples))] > last_left_bin[node]
                )
            grad_sum, hess_sum = (
                np.bincount(node, values, num_internal_nodes + 1)
                for values in (gradients, hessians)
            )
            forest.leaves[tree] = -self.learning_rate * grad_sum / (hess_sum + self.l2)
            margins += forest.leaves[tree, node]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, midway between adjacent values. The last edge is infinite."""
        distinct = np.append(np.unique(values), np.inf)
        quantile_idx = np.searchsorted(
            distinct, np.quantile(values, np.linspace(0, 1, self.bins), method="lower")
        )
        return (distinct[quantile_idx] + distinct[quantile_idx + 1]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin to send left for each node in a level.

        If no split has a positive gain, all bins go left.
        """
        histogram_idx = node * self.bins + binned

        def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            histograms = [
                np.bincount(idx, values, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for idx in histogram_idx
            ]
            left = np.stack(histograms, axis=1).cumsum(axis=2)
            return left, left[:, :, -1:] - left

        (left_grad, right_grad), (left_hess, right_hess) = compute_split_sums(
            gradients
        ), compute_split_sums(hessians)
        scores = left_grad**2 / (left_hess + self.l2) + right_grad**2 / (
            right_hess + self.l2
        )
        is_valid_split = np.minimum(left_hess, right_hess) >= self.min_leaf_weight
        gains = np.where(is_valid_split, scores - scores[:, :, -1:], 0).reshape(
            num_nodes, -1
        )
        feature, last_left_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, last_left_bin, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
