"""Streaming inference on user-business pairs. Streamed ratings are never passed to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starcast.collaborative.item_model import ItemModel
from starcast.models.predictor import Predictor
from starcast.sources.ratings import PAIR, clean_ratings
from starcast.storage.scratch import materialize
from starcast.storage.versions import Version
from starcast.streaming.batches import BatchStore


def _to_scoring_requests(pairs: DataFrame) -> DataFrame:
    return clean_ratings(pairs).select("file_pos", *PAIR)


class ItemModelScoring:
    """Appends an item-based prediction for every pair."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = BatchStore(spark, folder)

    def writer(self, pairs: DataFrame, model_folder: str) -> DataStreamWriter:
        """Load the model once and score each batch with the relevant subset of the model."""
        model = ItemModel.load(self.store.spark, model_folder)

        def score_batch(batch_df: DataFrame, version: Version) -> None:
            version.write(
                predictions=model.part_for(materialize(batch_df, "batch")).predict(
                    batch_df
                )
            )

        return self.store.writer(_to_scoring_requests(pairs), score_batch)

    def read(self) -> DataFrame:
        """Return all predictions written so far."""
        return self.store.appended("predictions")


class PredictorScoring:
    """Appends a saved predictor's `predictions` and quarantines pairs with missing features."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = BatchStore(spark, folder)

    def writer(self, pairs: DataFrame, model_folder: str) -> DataStreamWriter:
        """Load the model and its scaled profiles once, and score each batch with them."""
        predictor = Predictor.load(self.store.spark, model_folder)

        def score_batch(batch_df: DataFrame, version: Version) -> None:
            scored_df = materialize(predictor.score(batch_df), "scored")
            is_complete = col("complete")
            version.write(
                predictions=scored_df.filter(is_complete),
                quarantine=scored_df.filter(~is_complete),
            )

        return self.store.writer(_to_scoring_requests(pairs), score_batch)

    def read(self) -> DataFrame:
        """Return all processed pairs; `complete` is false for quarantined pairs."""
        return self.store.appended("predictions").unionByName(
            self.store.appended("quarantine")
        )
