"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector maps each row to a latent score, and ascending thresholds divide the scores
into grades: ``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 2000
_TOLERANCE = 1e-4


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with shared ``weights`` and ``thresholds`` between adjacent ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def chances(self, features: SparseMatrix) -> np.ndarray:
        """Return the probability of each grade, with one row per input row."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return -np.diff(
            sigmoid(features.times(self.weights)[:, None] - cutpoints), axis=1
        )


def _compute_loss_and_gradient(
    params: np.ndarray, features: SparseMatrix, ranks: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient at ``params`` (weights, then thresholds)."""
    weights, thresholds = np.split(params, [features.shape[1]])
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    p_at_least = sigmoid(scores - cutpoints[ranks])
    p_above = sigmoid(scores - cutpoints[ranks + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-15)
    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = -p_above * (1 - p_above) / likelihood
    grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
        ranks + 1, grad_upper, len(cutpoints)
    )
    gradient = np.concatenate(
        [features.column_sums(-grad_lower - grad_upper), grad_cutpoints[1:-1]]
    )
    return -np.log(likelihood).sum(), gradient


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, penalties: np.ndarray
) -> OrdinalModel:
    """Fit by maximum likelihood, with non-negative weights and per-weight L1 ``penalties``.

    Uses accelerated proximal gradient descent with backtracking line search. Grades absent from
    the training data get no threshold. With no training rows, the only grade is 0.
    """
    classes, ranks = np.unique(grades, return_inverse=True)
    n_weights = features.shape[1]
    if len(classes) < 2:
        return OrdinalModel(np.append(classes, 0)[:1], np.empty(0), np.zeros(n_weights))
    class_counts = np.bincount(ranks)
    cumulative_probs = np.cumsum(class_counts)[:-1] / len(ranks)
    params = lookahead = np.concatenate(
        [np.zeros(n_weights), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    l1_penalties = np.concatenate([penalties, np.zeros(len(cumulative_probs))])
    lower_bounds = np.where(np.arange(len(params)) < n_weights, 0, -np.inf)
    curvature = np.bincount(features.columns, features.values**2, n_weights)
    curvature = 1 + np.concatenate(
        [curvature, np.minimum(class_counts[:-1], class_counts[1:])]
    )

    step_size, steps_since_restart = 1.0, 0
    for _ in range(_MAX_STEPS):
        loss, gradient = _compute_loss_and_gradient(lookahead, features, ranks)
        while True:
            candidate = np.maximum(
                lookahead - step_size * (gradient + l1_penalties) / curvature,
                lower_bounds,
            )
            delta = candidate - lookahead
            loss_bound = (
                loss + gradient @ delta + curvature @ delta**2 / (2 * step_size)
            )
            if (
                _compute_loss_and_gradient(candidate, features, ranks)[0]
                <= loss_bound + 1e-9
            ):
                break
            step_size /= 2
        steps_since_restart = (
            0
            if (curvature * delta) @ (candidate - params) < 0
            else steps_since_restart + 1
        )
        params, lookahead = candidate, candidate + (
            candidate - params
        ) * steps_since_restart / (steps_since_restart + 3)
        step_size *= 1.1
        if np.abs(delta).max() < _TOLERANCE * min(step_size, 1):
            break
    return OrdinalModel(classes, np.sort(params[n_weights:]), params[:n_weights])
