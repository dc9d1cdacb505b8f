"""Bundle a fitted model with its feature profiles for scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.concurrency import run_concurrently
from starcast.features.profiles import FeatureSet
from starcast.models.base import Model, UntrainedModel
from starcast.models.boosted import BoostedModel
from starcast.models.dense import DenseModel
from starcast.models.linear import LinearModel
from starcast.storage.versions import Version, VersionedFolder

_MODEL_TYPES = {
    cls.kind: cls for cls in (BoostedModel, DenseModel, LinearModel, UntrainedModel)
}


@dataclass(frozen=True)
class Predictor:
    """Predicts ratings for user-business pairs."""

    features: FeatureSet
    model: Model

    def score(self, pairs: DataFrame, fill_missing: bool = False) -> DataFrame:
        """Add `complete` and `prediction` columns to a batch or streaming DataFrame of pairs.

        Pairs with missing features get a null prediction unless `fill_missing` is set, which
        imputes those features with the population mean.
        """
        if fill_missing:
            imputed_df = self.features.attach_mean_filled(pairs)
            features_df = imputed_df.withColumn("complete", imputed_df["n_filled"] == 0)
        else:
            features_df = self.features.attach(pairs)
        return self.model.transform(features_df).select(
            *pairs.columns, "complete", "prediction"
        )

    def save(self, version: Version) -> None:
        """Save the model, feature order, scaling ranges and profiles to `version`."""
        version.notes["model"] = self.model.kind
        run_concurrently(
            version.spark,
            lambda: self.features.save(version),
            lambda: self.model.save(version),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Predictor:
        """Load the published predictor from `folder`, rejecting a partially written version."""
        version = VersionedFolder(spark, folder).current()
        features = FeatureSet.load(version)
        return cls(
            features, _MODEL_TYPES[version.notes["model"]].load(version, features.names)
        )
