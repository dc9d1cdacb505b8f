"""Ordinary least squares regression, the baseline for the dense network and boosted trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starcast.models.base import LABEL, Model, UntrainedModel
from starcast.operators.moments import compute_means
from starcast.operators.vectors import sum_over_partitions
from starcast.storage.versions import Version

# Singular values of the centred, unit-norm features up to this size are treated as rounding error.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature."""

    kind: ClassVar[str] = "least_squares"

    intercept: float
    weights: dict[str, float]

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column (intercept + weighted features); null if any feature is null."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return rows.withColumn(output, sum(terms, lit(self.intercept)))

    def save(self, version: Version) -> None:
        """Save the coefficients to `version.notes`."""
        version.notes["coefficients"] = {
            "intercept": self.intercept,
            "weights": self.weights,
        }

    @classmethod
    def load(cls, version: Version, features: Sequence[str]) -> LinearModel:
        """Load a model written by `save`."""
        return cls(**version.notes["coefficients"])


@dataclass(frozen=True)
class LeastSquares:
    """Estimator for unregularized linear regression.

    With constant or collinear features, the solution is not unique. MLlib would return whichever
    one its solver converges to; this returns the minimum-norm solution.
    """

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Model:
        """Solve least squares from the R factor of a tall-skinny QR (TSQR) decomposition.

        Each task factorizes its own rows, and the R factors are tree-reduced (Demmel et al., 2012).
        The normal equations would square the condition number, and lose numerical rank when a
        single outlier dominates two features.
        """
        rows = examples.select(*features, LABEL)
        n, means = compute_means(rows, rows.columns)
        if n == 0:
            return UntrainedModel()
        n_cols = 1 + len(means)

        def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.linalg.qr(
                np.append(left, right).reshape(-1, n_cols), mode="r"
            ).ravel()

        def decompose(blocks: Iterator[np.ndarray]) -> np.ndarray:
            r_factor = np.zeros(n_cols * n_cols)
            for block in blocks:
                r_factor = merge(
                    r_factor, np.column_stack([np.ones(len(block)), block - means])
                )
            return r_factor

        r_factor = sum_over_partitions(
            rows, decompose, rows.rdd.getNumPartitions(), add=merge
        )
        intercept, *weights = _solve_min_norm(
            r_factor.reshape(n_cols, n_cols), means
        ).tolist()
        return LinearModel(intercept, dict(zip(features, weights)))


def _solve_min_norm(r_factor: np.ndarray, column_means: list[float]) -> np.ndarray:
    """Return the minimum-norm intercept and weights from the R factor of [1, features, label]."""
    # The first row holds the residual means left by rounding error during centring.
    *means, mean_label = column_means + r_factor[0, 1:] / r_factor[0, 0]
    means = np.array(means)
    inputs = r_factor[1:-1, 1:-1]
    label = r_factor[1:-1, -1]
    norms = np.where(inputs.any(axis=0), np.linalg.norm(inputs, axis=0), 1)
    u, singular_values, basis = np.linalg.svd(inputs / norms)
    basis = basis.T / norms[:, None]
    nonzero = singular_values > RANK_TOLERANCE
    weights = basis[:, nonzero] @ (u[:, nonzero].T @ label / singular_values[nonzero])
    solution = np.concatenate([[mean_label - means @ weights], weights])
    # Project out the null space component, which does not affect any training prediction.
    null_space, _ = np.linalg.qr(
        np.vstack([-means @ basis[:, ~nonzero], basis[:, ~nonzero]])
    )
    return solution - null_space @ (null_space.T @ solution)
