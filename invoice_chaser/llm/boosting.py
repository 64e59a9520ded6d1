"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits and leaf values follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
Every tree is complete and stored in level order, so node i has children 2i + 1 and 2i + 2. A node
with no valid positive-gain split has an infinite threshold and routes all rows to its left child.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 64
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one row per tree of split features, thresholds and leaf values in log-odds."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int,
    depth: int,
    learning_rate: float,
    seed: int
) -> BoostedTrees:
    """Fit boosted trees to 0/1 labels with logistic loss, randomly sampling half of the features per tree.

    With no training samples, the model always predicts 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )
    if not len(samples):
        return model
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T, strict=True)
        ]
    )
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(samples), prior)
    for tree in range(n_trees):
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        feature_subset = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        nodes = np.zeros(len(samples), np.intp)
        for level in range(depth):
            subset_indices, split_bins = _find_best_splits(
                bins[feature_subset], nodes, 2**level, residuals, hessians
            )
            features = feature_subset[subset_indices]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice], model.thresholds[tree, level_slice] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        leaf_values = np.bincount(nodes, residuals, 2**depth) / (
            np.bincount(nodes, hessians, 2**depth) + L2_PENALTY
        )
        model.leaves[tree] = learning_rate * leaf_values
        log_odds += model.leaves[tree, nodes]
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway to the next distinct value. The last is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[(np.arange(1, N_BINS + 1) * len(values) - 1) // N_BINS]
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as a feature and the left child's last bin."""
    flat_indices = nodes * N_BINS + bins

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, n_nodes * N_BINS)
                for indices in flat_indices
            ]
        )
        left = (
            histograms.reshape(len(bins), n_nodes, N_BINS).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.array([left, left[..., -1:] - left])

    scores = (
        compute_child_sums(residuals) ** 2 / (compute_child_sums(hessians) + L2_PENALTY)
    ).sum(axis=0)
    is_valid_split = compute_child_sums(None).min(axis=0) >= MIN_LEAF_ROWS
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), N_BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, N_BINS - 1)
