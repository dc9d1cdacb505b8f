"""Shared interfaces for feature-based models.

Training examples contain the feature columns, the `stars` label and a `file_pos` that distinguishes
duplicate rows. Fitting scans the examples several times, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.storage.versions import Version

LABEL = "stars"


class Model(Protocol):
    """A fitted model."""

    kind: ClassVar[str]

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add an unclipped, unrounded prediction column; null if any feature is null."""

    def save(self, version: Version) -> None:
        """Save the model's artifacts to `version`."""


class Regressor(Protocol):
    """An estimator that holds a model's hyperparameters."""

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Model:
        """Fit a model that predicts the star rating from `features`."""


@dataclass(frozen=True)
class UntrainedModel:
    """Placeholder model for an empty training set. Always predicts null."""

    kind: ClassVar[str] = "untrained"

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a null prediction column."""
        return rows.withColumn(output, lit(None).cast("double"))

    def save(self, version: Version) -> None:
        """Do nothing; this model has no state to save."""

    @classmethod
    def load(cls, version: Version, features: Sequence[str]) -> UntrainedModel:
        """Return a new instance; this model has no state to load."""
        return cls()
