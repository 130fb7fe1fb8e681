"""Gradient-boosted trees with logistic loss, stored as arrays so a page can be parsed and scored in the same task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_ROWS_PER_TREE = 4000
_LEARNING_RATE = 0.25
_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree in which node n has children 2n and 2n + 1. Values above a threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, feature_matrix: np.ndarray) -> np.ndarray:
        n_samples = feature_matrix.shape[1]
        node = np.ones(n_samples, np.intp)
        sample_indices = np.arange(n_samples)
        offsets = self.features * n_samples
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (
                feature_matrix.take(offsets[node] + sample_indices)
                > self.thresholds[node]
            )
        return self.leaves[node - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample. `feature_matrix` has shape (n_features, n_samples)."""
        return sum(
            (tree.score(feature_matrix) for tree in self.trees),
            np.zeros(feature_matrix.shape[1]),
        )


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level, choosing the highest-gain splits from gradient and Hessian histograms."""
    n_features, n_samples = bins.shape
    features = np.zeros(2**depth, np.intp)
    thresholds = np.zeros(2**depth, np.float32)
    offset_bins = bins + np.arange(n_features)[:, None] * _BINS
    node = np.zeros(n_samples, np.intp)
    for n_nodes in (2**level for level in range(depth)):
        hist_indices = (offset_bins + node * n_features * _BINS).ravel()
        left_gradient, left_hessian = (
            np.bincount(
                hist_indices, np.tile(values, n_features), n_nodes * n_features * _BINS
            )
            .reshape(n_nodes, n_features, _BINS)
            .cumsum(2)
            for values in (gradient, hessian)
        )
        right_gradient, right_hessian = (
            left[:, :, -1:] - left for left in (left_gradient, left_hessian)
        )
        gain = left_gradient**2 / (left_hessian + _REGULARIZATION)
        gain += right_gradient**2 / (right_hessian + _REGULARIZATION)
        feature, split_bin = np.divmod(gain.reshape(n_nodes, -1).argmax(1), _BINS)
        features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
            feature,
            edges[feature, split_bin],
        )
        node = 2 * node + (bins[feature[node], np.arange(n_samples)] > split_bin[node])
    newton_step = np.bincount(node, gradient, 2**depth) / (
        np.bincount(node, hessian, 2**depth) + _REGULARIZATION
    )
    return Tree(features, thresholds, -_LEARNING_RATE * newton_step)


def fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> BoostedTrees:
    """Fit boosted trees, training each on an importance-weighted subsample that favors large gradients."""
    quantiles = np.quantile(
        feature_matrix, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
    ).T
    edges = np.column_stack([quantiles, np.full(len(feature_matrix), np.inf)]).astype(
        np.float32
    )
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, feature_matrix)
        ],
        np.uint8,
    )
    rng = np.random.default_rng(seed)
    scores = np.zeros(len(labels))
    ensemble = []
    for _ in range(trees):
        probability = 1 / (1 + np.exp(-scores))
        gradient = probability - labels
        hessian = probability * (1 - probability)
        sampling_prob = np.minimum(
            np.abs(gradient) * _ROWS_PER_TREE / np.abs(gradient).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sampling_prob)
        weight = 1 / sampling_prob[sampled]
        ensemble.append(
            _grow_tree(
                bins[:, sampled],
                edges,
                gradient[sampled] * weight,
                hessian[sampled] * weight,
                depth,
            )
        )
        scores += ensemble[-1].score(feature_matrix)
    return BoostedTrees(tuple(ensemble))
