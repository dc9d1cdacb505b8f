"""Means and scatter matrices for a small number of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the mean)."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either has zero variance."""
        denominator = np.sqrt(self.scatter[i, i]) * np.sqrt(self.scatter[j, j])
        return (
            float(np.clip(self.scatter[i, j] / denominator, -1, 1))
            if denominator
            else None
        )


def compute_means(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[float]]:
    """Return the row count and column means, with no rounding error for constant columns."""
    mean_exprs = [
        when(F.min(c) == F.max(c), F.min(c)).otherwise(avg(c)) for c in columns
    ]
    n, *means = df.agg(count("*"), *mean_exprs).first()
    return n, means


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments in two passes. The columns must not contain nulls.

    Centring first preserves precision when an outlier has compressed a column's values into a
    narrow range. A constant column is centred on its own value, so its scatter is exactly 0.
    """
    n_cols = len(columns)
    n, means = compute_means(df, columns)
    scatter = np.zeros((n_cols, n_cols))
    if n == 0:
        return Moments(0, np.zeros(n_cols), scatter)
    centred_df = df.select(
        *((col(c) - mean).alias(c) for c, mean in zip(columns, means))
    )
    pairs = list(combinations_with_replacement(range(n_cols), 2))
    sums = centred_df.selectExpr(
        *(f"sum({columns[i]} * {columns[j]})" for i, j in pairs)
    ).first()
    for (i, j), total in zip(pairs, sums):
        scatter[i, j] = scatter[j, i] = total
    return Moments(n, np.array(means), scatter)
