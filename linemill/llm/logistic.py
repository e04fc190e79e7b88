"""Sparse logistic regression with a penalty on the score differences of given pairs."""

import itertools
from dataclasses import dataclass, replace

import numpy as np

# Applies only while selecting the active set. The final pass runs until it converges.
MAX_ITERATIONS = 1000
TOLERANCE = 1e-6
L2_PENALTY = 1.0
INITIAL_ACTIVE_FEATURES = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only(self, columns: np.ndarray) -> "SparseRows":
        """Return the submatrix for `columns`, which must be sorted in ascending order."""
        mask = np.isin(self.columns, columns)
        indices = np.searchsorted(columns, self.columns[mask])
        return SparseRows(
            self.rows[mask], indices, self.values[mask], (self.shape[0], len(columns))
        )

    def minus(self, other: "SparseRows") -> "SparseRows":
        rows = np.append(self.rows, other.rows)
        columns = np.append(self.columns, other.columns)
        return SparseRows(
            rows, columns, np.append(self.values, -other.values), self.shape
        )

    def curvature(self, row_weights: np.ndarray, more: float = 0.0) -> np.ndarray:
        """Return a diagonal upper bound on the weighted Gram matrix.

        `more` is added to each row's L1 norm to cover columns not stored here, such as the bias.
        """
        abs_matrix = replace(self, values=np.abs(self.values))
        return abs_matrix.transposed_times(
            row_weights * (more + abs_matrix.times(np.ones(self.shape[1])))
        )


def fit_paired(
    examples: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    differences: SparseRows,
    penalties: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize log loss plus pairwise and elastic net penalties.

    `examples` must be non-negative, and `counts` gives their sample weights. Each row of
    `differences` adds half its penalty times its squared score to the objective. Most weights end
    up zero, so the solver runs on an active set of features, which grows until no other feature
    could lower the objective.
    """
    weights = np.zeros(examples.shape[1])
    bias = 0.0
    active = np.empty(0, np.int64)
    is_final_pass = False
    while True:
        subproblem = (
            examples.only(active),
            labels,
            counts,
            differences.only(active),
            penalties,
        )
        initial_params = np.append(weights[active], bias)
        weights[active], bias = _proximal_gradient_descent(
            *subproblem, l1_penalty, initial_params, is_final_pass
        )
        abs_grad = np.abs(
            _gradient(examples, labels, counts, differences, penalties, weights, bias)
        )
        abs_grad[[*active, -1]] = 0
        candidates = np.argsort(-abs_grad, kind="stable")[
            : INITIAL_ACTIVE_FEATURES + len(active)
        ]
        new_features = candidates[abs_grad[candidates] > l1_penalty]
        if is_final_pass and not len(new_features):
            return weights, bias
        active = np.union1d(active, new_features)
        is_final_pass = not len(new_features)


def _gradient(
    examples, labels, counts, differences, penalties, weights, bias
) -> np.ndarray:
    """Return the gradient of the smooth part of the objective, with the bias component last."""
    errors = counts * (sigmoid(examples.times(weights) + bias) - labels)
    pair_grad = differences.transposed_times(penalties * differences.times(weights))
    # A pseudocount of 0.5 per class keeps the bias finite if the data contains only one class.
    bias_grad = errors.sum() + sigmoid(bias) - 0.5
    return np.append(
        examples.transposed_times(errors) + pair_grad + L2_PENALTY * weights, bias_grad
    )


def _proximal_gradient_descent(
    examples,
    labels,
    counts,
    differences,
    penalties,
    l1_penalty,
    initial_params,
    is_final_pass,
):
    """Run accelerated proximal gradient descent with a separate step size for each weight."""
    row_norms = 1 + examples.times(np.ones(examples.shape[1]))
    curvature = (
        examples.curvature(counts / 4, more=1)
        + differences.curvature(penalties)
        + L2_PENALTY
    )
    step_sizes = 1 / np.append(curvature, (counts @ row_norms + 1) / 4)
    shrinkage = np.append(l1_penalty * step_sizes[:-1], 0)

    params = lookahead = initial_params
    momentum_steps = 0
    for _ in itertools.count() if is_final_pass else range(MAX_ITERATIONS):
        grad = _gradient(
            examples,
            labels,
            counts,
            differences,
            penalties,
            lookahead[:-1],
            lookahead[-1],
        )
        prox_input = lookahead - step_sizes * grad
        next_params = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - shrinkage, 0
        )
        delta = next_params - params
        correction = next_params - lookahead
        # Adaptive restart: reset momentum whenever it opposes the descent direction.
        momentum_steps = (
            momentum_steps + 1 if (correction / step_sizes) @ delta >= 0 else 0
        )
        params = next_params
        lookahead = next_params + momentum_steps / (momentum_steps + 3) * delta
        if max(np.abs(delta).max(), np.abs(correction).max()) < TOLERANCE:
            break
    return params[:-1], float(params[-1])
