"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Inference therefore takes only
a few vectorized comparisons per tree, so DOM nodes can be scored in the task that parsed them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.3
_L2 = 1.0
# Per-tree subsampling: the approximate row count and the fraction of features.
_ROWS_PER_TREE = 8000
_FEATURE_SHARE = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble: each tree's per-level split features and thresholds, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample in a matrix of shape `(n_features, n_samples)`."""
        scores = np.zeros(values.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            scores += leaves[_leaf_indices(values, features, thresholds)]
        return scores


def fit_trees(
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 5,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble by Newton boosting on the logistic loss, with histogram-based splits."""
    rng = np.random.default_rng(seed)
    edges = np.array([_edges(row) for row in values])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, values)], np.uint8)
    scores, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = (1 + np.tanh(scores / 2)) / 2
        residuals, hessians = labels - probs, probs * (1 - probs)
        # Importance-sample rows by residual; inverse-probability weights correct the bias.
        importance = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
        sample_probs = np.minimum(_ROWS_PER_TREE * importance / importance.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(bins))[
            : round(_FEATURE_SHARE * len(bins)) + 1
        ]
        weighted = (
            residuals[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
        )
        selected, split_bins = _grow_tree(
            bins[np.ix_(feature_subset, rows)], *weighted, depth
        )
        features = feature_subset[selected]
        leaf_ids = _leaf_indices(bins, features, split_bins)
        sums = [
            np.bincount(leaf_ids, weights, 2**depth)
            for weights in (residuals, hessians)
        ]
        leaves = _LEARNING_RATE * sums[0] / (sums[1] + _L2)
        scores += leaves[leaf_ids]
        trees.append((features, edges[features, split_bins], leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: the distinct values of a low-cardinality feature, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Return the feature and bin of the highest-gain split at each level."""
    leaf_ids = np.zeros(len(residuals), np.int64)
    splits = []
    for level in range(depth):
        hist_indices = leaf_ids * _BINS + bins
        cum_resid, cum_hess = (
            np.array(
                [np.bincount(row, weights, _BINS << level) for row in hist_indices]
            )
            .reshape(len(bins), -1, _BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2
        )
        gain = (cum_resid**2 / (cum_hess + _L2) + right_gain).sum(axis=1)
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        splits.append((feature, split_bin))
        leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
    return np.transpose(splits)


def _leaf_indices(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(values.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_ids = 2 * leaf_ids + (values[feature] > threshold)
    return leaf_ids
