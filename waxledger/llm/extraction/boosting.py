"""Gradient-boosted decision trees with logistic loss, stored as plain arrays for use on executors.

Scoring must run in the same task as parsing, because decoding needs all nodes of a page at once.
Trees are grown level by level on binned features, with Newton steps (Chen and Guestrin, 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32

# Examples with an absolute gradient below this value are subsampled during split finding.
_GRADIENT_TOLERANCE = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example in a ``(n_features, n_examples)`` matrix."""
        feature_matrix = np.ascontiguousarray(feature_matrix)
        return sum(
            leaves.take(_predict_leaves(features, thresholds, feature_matrix))
            for features, thresholds, leaves in zip(
                self.features, self.thresholds, self.leaves
            )
        )


@dataclass(frozen=True)
class BoostingTrainer:
    """Trainer for boosted trees. Each tree samples a random ``feature_share`` of the features."""

    n_trees: int = 80
    depth: int = 6
    rate: float = 0.3
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, feature_matrix: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the trees to a ``(n_features, n_examples)`` matrix and boolean labels."""
        feature_matrix = np.ascontiguousarray(feature_matrix)
        edges = np.quantile(
            feature_matrix, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [
                row_edges.searchsorted(row)
                for row_edges, row in zip(edges, feature_matrix)
            ],
            np.uint8,
        )
        edges = np.pad(edges, ((0, 0), (0, 1)), constant_values=np.inf)
        rng = np.random.default_rng(self.seed)
        scores = np.zeros(len(labels))
        trees = []
        for _ in range(self.n_trees):
            sampled_features = rng.permutation(len(bins))[
                : max(1, round(self.feature_share * len(bins)))
            ]
            probs = 0.5 + 0.5 * np.tanh(scores / 2)
            gradients, hessians = probs - labels, probs * (1 - probs)
            sample_probs = np.minimum(np.abs(gradients) / _GRADIENT_TOLERANCE, 1)
            sample = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
            split_features, split_bins = self._grow(
                bins[np.ix_(sampled_features, sample)],
                *(x[sample] / sample_probs[sample] for x in (gradients, hessians)),
            )
            features = sampled_features[split_features]
            thresholds = edges[sampled_features[split_features], split_bins]
            leaf = _predict_leaves(features, thresholds, feature_matrix)
            grad_sum, hess_sum = (
                np.bincount(leaf, x, 1 << self.depth) for x in (gradients, hessians)
            )
            leaf_values = -self.rate * grad_sum / (hess_sum + self.l2)
            scores += leaf_values[leaf]
            trees.append((features, thresholds, leaf_values))
        return BoostedTrees(*map(np.array, zip(*trees)))

    def _grow(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree and return the feature index and bin of each split."""
        examples = np.arange(len(gradients))
        node = np.zeros(len(gradients), np.intp)
        split_features, split_bins = [], []
        for level in range(self.depth):
            hist_offsets = node * _BINS
            gains = [
                self._gains(hist_offsets + row, gradients, hessians, 1 << level)
                for row in bins
            ]
            best_feature, best_bin = np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
            node = 2 * node + (bins[best_feature[node], examples] > best_bin[node])
            split_features.append(best_feature)
            split_bins.append(best_bin)
        return np.concatenate(split_features), np.concatenate(split_bins)

    def _gains(
        self,
        hist_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Compute the gain from splitting each node after each bin of one feature."""
        cum_grad, cum_hess = (
            np.bincount(hist_indices, values, n_nodes * _BINS)
            .reshape(n_nodes, _BINS)
            .cumsum(axis=1)
            for values in (gradients, hessians)
        )
        left_gain = cum_grad**2 / (cum_hess + self.l2)
        return left_gain + (cum_grad[:, -1:] - cum_grad) ** 2 / (
            cum_hess[:, -1:] - cum_hess + self.l2
        )


def _predict_leaves(
    features: np.ndarray, thresholds: np.ndarray, feature_matrix: np.ndarray
) -> np.ndarray:
    """Return each example's leaf index in one tree."""
    examples = np.arange(feature_matrix.shape[1])
    values = feature_matrix.ravel()
    row_offsets = features * len(examples)
    node = np.zeros(len(examples), np.intp)
    for _ in range(len(features).bit_length()):
        node = (
            2 * node
            + 1
            + (values.take(row_offsets.take(node) + examples) > thresholds.take(node))
        )
    return node - len(features)
