"""Histogram-based regression trees and gradient boosting for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from touchline.llm.ordinal import sigmoid

BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class FeatureBins:
    """Bin edges for each feature, with at most ``BINS`` bins per feature."""

    edges: list[np.ndarray]

    @classmethod
    def of(cls, features: np.ndarray) -> FeatureBins:
        """Compute approximately equal-frequency bins, with edges midway between observed values."""
        edges = []
        for column in features.T:
            values, counts = np.unique(column, return_counts=True)
            cut_indices = np.arange(len(values))
            if len(values) > BINS:
                cut_indices = np.searchsorted(
                    counts.cumsum(), np.arange(1, BINS) * len(column) / BINS
                )
            cut_indices = np.unique(cut_indices[cut_indices < len(values) - 1])
            edges.append((values[cut_indices] + values[cut_indices + 1]) / 2)
        return cls(edges)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with shape ``(n_features, n_samples)``."""
        bin_indices = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]
        return np.array(bin_indices, np.uint8)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored per level as each node's split feature and last left bin."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) of ``bins``."""
        nodes = np.zeros(bins.shape[1], np.int64)
        for level in self.levels:
            nodes = _route_to_children(bins, nodes, *level)
        return self.values[nodes]


def _route_to_children(
    bins: np.ndarray, nodes: np.ndarray, feature: np.ndarray, threshold: np.ndarray
):
    sample_bins = bins.take(feature[nodes] * len(nodes) + np.arange(len(nodes)))
    return 2 * nodes + (sample_bins > threshold[nodes])


def build_histograms(
    bucket_ids: np.ndarray, residuals: np.ndarray, weights: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Sum the residuals and the weights per histogram bucket."""
    return np.array(
        [np.bincount(bucket_ids, values, n_buckets) for values in (residuals, weights)]
    )


def compute_leaf_values(sums: np.ndarray) -> np.ndarray:
    """Compute each leaf's regularized Newton step from its residual and weight sums."""
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def compute_gain(sums: np.ndarray) -> np.ndarray:
    """Compute the gain (loss reduction) of each leaf's Newton step."""
    return sums[0] * compute_leaf_values(sums)


def grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Greedily grow a tree level by level for one Newton step, scaled by the learning ``rate``."""
    nodes = np.zeros(bins.shape[1], np.int64)
    levels = []
    for n_nodes in 2 ** np.arange(depth):
        node_offsets = nodes * BINS
        histograms = [
            build_histograms(node_offsets + row, residuals, weights, n_nodes * BINS)
            for row in bins
        ]
        left_sums = (
            np.reshape(histograms, (-1, 2, n_nodes, BINS))
            .transpose(1, 2, 0, 3)
            .cumsum(axis=3)
        )
        gains = compute_gain(left_sums) + compute_gain(left_sums[..., -1:] - left_sums)
        levels.append(np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS))
        nodes = _route_to_children(bins, nodes, *levels[-1])
    return Tree(
        levels,
        rate
        * compute_leaf_values(build_histograms(nodes, residuals, weights, 2**depth)),
    )


def compute_residuals_and_weights(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the residuals (negative gradients) and weights (Hessians) of the logistic loss."""
    probs = sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    binning: FeatureBins
    trees: list[Tree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of ``features``."""
        bins = self.binning.bins(features)
        return sum((tree.predict(bins) for tree in self.trees), np.zeros(len(features)))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit ``n_trees`` boosted trees, each on an importance sample that favors large residuals."""
    binning = FeatureBins.of(features)
    rng = np.random.default_rng(0)
    bins = binning.bins(features)
    log_odds = np.zeros(len(features))
    trees = []
    for _ in range(n_trees):
        residuals, weights = compute_residuals_and_weights(labels, log_odds)
        sample_probs = np.clip(np.abs(residuals), 0.15, 1)
        sampled = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
        reweighted = (residuals / sample_probs)[sampled], (weights / sample_probs)[
            sampled
        ]
        trees.append(grow_tree(bins.take(sampled, axis=1), *reweighted, depth, rate))
        log_odds += trees[-1].predict(bins)
    return BoostedTrees(binning, trees)
