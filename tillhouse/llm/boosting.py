"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 32
# L2 regularisation added to each leaf's Hessian sum, which shrinks the values of leaves with little support.
L2_PENALTY = 10.0
# Fraction of features sampled per tree, so that no single feature dominates.
FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node `i` branches to `2i + 2` above its threshold, otherwise to `2i + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.3,
        seed: int = 0,
    ) -> BoostedTrees:
        """Fit with Newton steps on the logistic loss. `values` has shape (features, samples)."""
        rng = np.random.default_rng(seed)
        bin_edges = np.array([_compute_bin_edges(feature) for feature in values])
        bins = np.array(
            [
                np.searchsorted(edges, feature)
                for edges, feature in zip(bin_edges, values)
            ],
            np.uint8,
        )
        logits, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-logits))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            # Downsample examples with small residuals; inverse probability weights correct the bias.
            sample_probs = np.clip(8 * np.abs(residuals), 0.05, 1)
            sample_ids = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            feature_ids = np.sort(
                rng.permutation(len(bins))[
                    : max(2, round(FEATURE_FRACTION * len(bins)))
                ]
            )
            split_features, split_bins, leaves = _grow_tree(
                bins[feature_ids][:, sample_ids],
                (residuals / sample_probs)[sample_ids],
                (hessians / sample_probs)[sample_ids],
                depth,
            )
            trees.append(
                (
                    feature_ids[split_features],
                    bin_edges[feature_ids[split_features], split_bins],
                    learning_rate * leaves,
                )
            )
            logits += _predict_tree(values, *trees[-1])
        return cls(*map(np.array, zip(*trees)))

    def logits(self, values: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each column of `values`."""
        return sum(
            _predict_tree(values, *tree)
            for tree in zip(self.features, self.thresholds, self.leaves)
        )


def _compute_bin_edges(feature: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: distinct values for a low-cardinality feature, otherwise quantiles."""
    edges = np.unique(feature)
    if len(edges) >= MAX_BINS:
        edges = np.unique(
            np.quantile(
                feature, np.arange(MAX_BINS - 1) / (MAX_BINS - 1), method="lower"
            )
        )
    return np.pad(edges, (0, MAX_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level. Return each node's split feature and last left bin, and the leaf values."""
    node = np.zeros(len(residuals), np.int64)
    splits = []
    for num_nodes in 1 << np.arange(depth):
        histogram_indices = node * MAX_BINS + bins

        def compute_left_sums(weights: np.ndarray) -> np.ndarray:
            histograms = np.array(
                [
                    np.bincount(row, weights, num_nodes * MAX_BINS)
                    for row in histogram_indices
                ]
            )
            return (
                histograms.reshape(len(bins), num_nodes, MAX_BINS)
                .transpose(1, 0, 2)
                .cumsum(axis=2)
            )

        left_resid = compute_left_sums(residuals)
        left_hess = compute_left_sums(hessians)
        gain = left_resid**2 / (left_hess + L2_PENALTY) + (
            left_resid[..., -1:] - left_resid
        ) ** 2 / (left_hess[..., -1:] - left_hess + L2_PENALTY)
        split_features, split_bins = np.divmod(
            gain.reshape(num_nodes, -1).argmax(axis=1), MAX_BINS
        )
        splits.append((split_features, split_bins))
        node = 2 * node + (
            bins[split_features[node], np.arange(len(node))] > split_bins[node]
        )
    leaves = np.bincount(node, residuals, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + L2_PENALTY
    )
    return *map(np.concatenate, zip(*splits)), leaves


def _predict_tree(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    sample_ids = np.arange(values.shape[1])
    flat_values = values.ravel()
    row_offsets = features * len(sample_ids)
    node = np.zeros_like(sample_ids)
    for _ in range(len(features).bit_length()):
        node = (
            2 * node
            + 1
            + (flat_values[row_offsets[node] + sample_ids] > thresholds[node])
        )
    return leaves[node - len(features)]
