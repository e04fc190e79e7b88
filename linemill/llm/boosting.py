"""Gradient-boosted trees that are fitted on a small table and applied as a column expression."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit

from linemill.llm.expressions import nested_literal
from linemill.llm.logistic import sigmoid

TREES_TYPE = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order. Rows go right if the feature exceeds the split threshold."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def values(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        features = np.array(self.features)
        thresholds = np.array(self.cuts)
        node = np.zeros(len(samples), np.int64)
        for _ in range(len(thresholds).bit_length()):
            node = (
                2 * node
                + 1
                + (samples[np.arange(len(samples)), features[node]] > thresholds[node])
            )
        return np.array(self.leaves)[node - len(thresholds)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over small non-negative integer features. Leaf values sum to the log odds."""

    trees: list[Tree]
    depth: int

    @staticmethod
    def fit(
        samples: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss, using `weights` as sample frequency weights."""
        fitted_trees, margins = [], np.zeros(len(samples))
        for _ in range(trees):
            probs = sigmoid(margins)
            neg_gradients = weights * (labels - probs)
            hessians = weights * probs * (1 - probs)
            fitted_trees.append(
                _grow_tree(samples, neg_gradients, hessians, depth, learning_rate)
            )
            margins += fitted_trees[-1].values(samples)
        return BoostedTrees(fitted_trees, depth)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        return sum(tree.values(samples) for tree in self.trees)

    def margin(self, features: Column) -> Column:
        """Build a column expression that computes the log odds from a feature array."""

        def add_tree(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = features[tree["features"][node]] > tree["cuts"][node]
                return 2 * node + 1 + goes_right.cast("int")

            node = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return acc + tree["leaves"][node - (2**self.depth - 1)]

        trees = nested_literal(list(map(asdict, self.trees)), TREES_TYPE)
        return aggregate(trees, lit(0.0), add_tree)


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map margins to calibrated log odds (Platt, 1999)."""
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - probs))
        )
    return coefficients


def _grow_tree(
    samples, neg_gradients, hessians, depth: int, learning_rate: float
) -> Tree:
    """Grow a tree level by level, choosing splits from gradient and Hessian histograms."""
    num_features = samples.shape[1]
    num_bins = int(samples.max()) + 1
    features, thresholds, node = [], [], np.zeros(len(samples), np.int64)
    for level in range(depth):
        shape = (2**level, num_features, num_bins)
        bin_indices = (
            (node[:, None] * num_features + np.arange(num_features)) * num_bins
            + samples
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(bin_indices, np.repeat(terms, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for terms in (neg_gradients, hessians)
        )
        right_gains = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + 1
        )
        gains = grad_sum**2 / (hess_sum + 1) + right_gains
        feature, threshold = np.divmod(gains.reshape(shape[0], -1).argmax(1), num_bins)
        features += feature.tolist()
        thresholds += threshold.tolist()
        node = 2 * node + (
            samples[np.arange(len(samples)), feature[node]] > threshold[node]
        )
    grad_sum, hess_sum = (
        np.bincount(node, terms, 2**depth) for terms in (neg_gradients, hessians)
    )
    return Tree(
        features, thresholds, (learning_rate * grad_sum / (hess_sum + 1)).tolist()
    )
