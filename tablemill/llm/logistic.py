"""Sparse logistic regression with a penalty on the difference between the logits of paired inputs."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS, _TOLERANCE = 2_000, 1e-4


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` at the given ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def combine(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def curvature(self, row_weights: np.ndarray) -> np.ndarray:
        """Return a diagonal upper bound on ``X.T @ diag(row_weights) @ X``."""
        abs_matrix = SparseMatrix(
            self.rows, self.columns, np.abs(self.values), self.shape
        )
        return abs_matrix.combine(row_weights * abs_matrix.dot(np.ones(self.shape[1])))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    example_weights: np.ndarray,
    differences: SparseMatrix,
    pair_weights: np.ndarray,
    num_sparse: int,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Minimise the sum of weighted log loss, weighted squared logit differences of pairs, and L1 and L2 penalties.

    The L1 penalty applies only to the first ``num_sparse`` weights, which are also constrained to be non-negative. Uses
    accelerated projected gradient descent with per-coordinate step sizes and adaptive restart, which resets the
    momentum whenever it points in an ascent direction.
    """
    l1_mask = np.arange(examples.shape[1]) < num_sparse
    lower_bounds = np.where(l1_mask, 0, -np.inf)
    curvature = (
        examples.curvature(example_weights / 4)
        + differences.curvature(2 * pair_weights)
        + l2
    )
    weights = lookahead = np.zeros(examples.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        gradient = examples.combine(
            example_weights * (sigmoid(examples.dot(lookahead)) - labels)
        )
        gradient += (
            differences.combine(2 * pair_weights * differences.dot(lookahead))
            + l2 * lookahead
            + l1 * l1_mask
        )
        updated = np.maximum(lookahead - gradient / curvature, lower_bounds)
        if np.abs(updated - lookahead).max() < _TOLERANCE:
            return updated
        momentum_steps = (
            0
            if (curvature * (lookahead - updated)) @ (updated - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    return weights
