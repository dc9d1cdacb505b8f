"""Logistic regression on a bounded sample with a few dense and many sparse binary features."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_NUM_ITERATIONS = 400
_INITIAL_LEARNING_RATE = 0.5
_DENSE_PENALTY = 0.1
_ZERO_PROBABILITY_LOGIT = -20.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Features:
    """A dense feature matrix plus a sparse binary matrix in COO format (`rows`, `columns`)."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def with_dense(self, column: np.ndarray) -> Features:
        """Return a copy with `column` appended to the dense features."""
        return replace(self, dense=np.column_stack([self.dense, column]))


@dataclass(frozen=True)
class LogisticModel:
    """Fitted model with `weights` ordered as intercept, dense features, then binary features."""

    weights: np.ndarray

    def predict(self, features: Features) -> np.ndarray:
        """Return the positive-class probability for each row."""
        n_rows, n_dense = features.dense.shape
        intercept, dense_weights, binary_weights = np.split(
            self.weights, [1, 1 + n_dense]
        )
        binary_logits = np.bincount(
            features.rows, binary_weights[features.columns], n_rows
        )
        return sigmoid(
            intercept + (features.dense * dense_weights).sum(1) + binary_logits
        )


def fit_logistic(
    features: Features, labels: np.ndarray, penalties: np.ndarray
) -> LogisticModel:
    """Minimize log loss using projected Adam, ignoring rows with NaN labels.

    Binary feature weights are constrained to be non-negative, and each has its own L2
    regularization strength in `penalties`.
    """
    has_label = ~np.isnan(labels)
    n_dense = features.dense.shape[1]
    n_binary = len(penalties)
    penalties = np.concatenate([[0], np.full(n_dense, _DENSE_PENALTY), penalties])
    weights, first_moment, second_moment = np.zeros((3, 1 + n_dense + n_binary))
    if not np.nansum(labels):
        weights[0] = _ZERO_PROBABILITY_LOGIT
        return LogisticModel(weights)
    for step in range(1, _NUM_ITERATIONS + 1):
        errors = np.where(
            has_label, LogisticModel(weights).predict(features) - labels, 0
        )
        gradient = penalties * weights + np.concatenate(
            [
                [errors.sum()],
                np.einsum("i,ij->j", errors, features.dense),
                np.bincount(features.columns, errors[features.rows], n_binary),
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            _INITIAL_LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        weights[1 + n_dense :] = weights[1 + n_dense :].clip(min=0)
    return LogisticModel(weights)
