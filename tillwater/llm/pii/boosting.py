"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split. Each tree is therefore a lookup
table indexed by a few comparisons, which NumPy evaluates for many rows at once.
"""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_LEAF_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding."""
        bin_edges = [_compute_bin_thresholds(column) for column in rows.T]
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        rng = np.random.default_rng(0)
        margins = np.zeros(len(rows))
        splits, leaves = [], []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            grad_hess = np.array([labels - probs, probs * (1 - probs)])
            # Rows with small gradients barely affect a split, so subsample and reweight them.
            sample_probs = np.clip(8 * np.abs(grad_hess[0]), 0.05, 1)
            is_sampled = rng.random(len(rows)) < sample_probs
            tree_splits = _choose_splits(
                bins[:, is_sampled],
                grad_hess[:, is_sampled] / sample_probs[is_sampled],
                depth,
            )
            leaf_ids = sum(
                (bins[f] > split_bin) << level
                for level, (f, split_bin) in enumerate(tree_splits)
            )
            gradient, hessian = (
                np.bincount(leaf_ids, weights, 1 << depth) for weights in grad_hess
            )
            leaves.append(rate * gradient / (hessian + _LEAF_PENALTY))
            splits.append(
                [
                    (f, bin_edges[f].take(split_bin, mode="clip"))
                    for f, split_bin in tree_splits
                ]
            )
            margins += leaves[-1][leaf_ids]
        features, thresholds = np.moveaxis(np.array(splits), 2, 0)
        return cls(features.astype(int), thresholds, np.array(leaves))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each row."""
        bit_weights = 1 << np.arange(self.features.shape[1])
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum(
            leaves[(rows[:, features] > thresholds) @ bit_weights]
            for features, thresholds, leaves in trees
        )


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing map from margins to the positive rate on held-out rows."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression with the pool adjacent violators algorithm."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            [unique_margins * counts, np.bincount(inverse, labels), counts]
        ):
            while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
                pool = pool + pools.pop()
            pools.append(pool)
        margin_sums, positives, counts = np.transpose(pools)
        return cls(margin_sums / counts, positives / counts)

    def chance(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return sorted bin thresholds. The last is infinite, so no value exceeds it."""
    values = np.unique(column)
    if len(values) > _N_BINS:
        values = np.unique(np.quantile(column, np.linspace(0, 1, _N_BINS)))
    return np.append((values[:-1] + values[1:]) / 2, np.inf)


def _choose_splits(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Greedily pick each level's (feature, bin) split by total gain over the current leaves."""
    leaf_ids = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        flat_indices = bins + leaf_ids * _N_BINS
        histograms = [
            [np.bincount(row, weights, _N_BINS << level) for row in flat_indices]
            for weights in grad_hess
        ]
        left_sums = np.reshape(histograms, (2, len(bins), -1, _N_BINS)).cumsum(axis=3)
        child_sums = (left_sums, left_sums[..., -1:] - left_sums)
        gains = sum(
            gradient**2 / (hessian + _LEAF_PENALTY) for gradient, hessian in child_sums
        )
        feature, split_bin = divmod(int(gains.sum(axis=1).argmax()), _N_BINS)
        splits.append((feature, split_bin))
        leaf_ids += (bins[feature] > split_bin) << level
    return splits
