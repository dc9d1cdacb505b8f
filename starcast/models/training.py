"""Build training sets by joining ratings to their features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from starcast.features.profiles import FeatureSet
from starcast.models.base import LABEL, Regressor
from starcast.models.predictor import Predictor
from starcast.operators.frames import require_empty
from starcast.sources.ratings import PAIR
from starcast.storage.scratch import materialize_compact


@dataclass(frozen=True)
class TrainingSet:
    """Source `ratings` and their feature `rows`, materialized for reuse across models and passes."""

    features: FeatureSet
    ratings: DataFrame
    rows: DataFrame

    @classmethod
    def build(
        cls,
        features: FeatureSet,
        ratings: DataFrame,
        strict: bool = False,
        with_ids: bool = True,
    ) -> TrainingSet:
        """Join features to the ratings. If `strict`, raise on any missing feature or label.

        IDs account for most of the row size and no model trains on them. If `with_ids` is False,
        each ID is dropped after its lookup, leaving only `file_pos` to identify the rating.
        """
        label_reason = when(isnull(LABEL), "missing_label")
        reason = when(col("complete"), label_reason).otherwise("missing_feature")
        df = features.attach(ratings).withColumn("reason", reason).drop("complete")
        materialized_df = materialize_compact(
            df if with_ids else df.drop(*PAIR), "training"
        )
        training_set = cls(features, ratings, materialized_df)
        if strict:
            require_empty(
                training_set.quarantine, "some training ratings can't be used"
            )
        return training_set

    @property
    def examples(self) -> DataFrame:
        """Valid rows with all features and a label, including duplicates."""
        return self.rows.filter(isnull("reason")).drop("reason")

    @property
    def quarantine(self) -> DataFrame:
        """Rows with a missing feature or label, along with the rejection `reason`."""
        id_cols = (key for key in PAIR if key in self.rows.columns)
        return self.rows.filter(isnotnull("reason")).select(
            "file_pos", *id_cols, LABEL, "reason"
        )

    def fit(self, regressor: Regressor) -> Predictor:
        """Fit a model to the training examples."""
        return Predictor(
            self.features, regressor.fit(self.examples, self.features.names)
        )
