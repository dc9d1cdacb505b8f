"""Online training of the dense network on a stream of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import stddev_pop
from pyspark.sql.streaming import DataStreamWriter

from starcast.concurrency import run_concurrently
from starcast.features.profiles import FeatureSet, full_features
from starcast.functions.metrics import rmse
from starcast.models.base import LABEL, UntrainedModel
from starcast.models.dense import DenseModel, DenseRegressor, load_state, save_state
from starcast.models.network import TrainingState
from starcast.models.predictor import Predictor
from starcast.models.training import TrainingSet
from starcast.operators.frames import create_small_df
from starcast.sources.ratings import clean_ratings
from starcast.sources.site import Site
from starcast.storage.versions import Version, VersionedFolder
from starcast.streaming.batches import BatchStore

_PROGRESS = {
    "n_examples": "bigint",
    "examples_seen": "bigint",
    "mean_rmse": "double",
    "rmse_before": "double",
    "rmse_after": "double",
}


def _load_batch_state(version: Version | None) -> TrainingState | None:
    """Load a batch's saved training state, or return None if no examples have been seen yet."""
    return load_state(version) if version and version.notes["examples_seen"] else None


class DenseTraining:
    """Trains one distributed epoch per micro-batch, then publishes the full training state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        regressor: DenseRegressor = DenseRegressor(),
    ) -> None:
        self.store = BatchStore(spark, folder)
        self.regressor = regressor
        self._features = VersionedFolder(spark, f"{folder}/features")

    def writer(self, ratings: DataFrame, site: Site) -> DataStreamWriter:
        """Train on a stream of rating rows.

        The first run scales and saves the site's profiles. Restarts reuse the saved features so
        that input scaling stays consistent for the lifetime of the network.
        """
        if not self._features.latest():
            with self._features.publish() as version:
                full_features(site).save(version)
        features = FeatureSet.load(self._features.current())

        def train_batch(batch_df: DataFrame, version: Version) -> None:
            training_set = TrainingSet.build(features, batch_df)
            run_concurrently(
                version.spark,
                lambda: self._train(training_set.examples, features.names, version),
                lambda: version.write_table("quarantine", training_set.quarantine),
            )

        return self.store.writer(clean_ratings(ratings), train_batch)

    def _train(
        self, examples: DataFrame, feature_names: tuple[str, ...], version: Version
    ) -> None:
        n_examples, initial_state = self.regressor.start(examples, feature_names)
        state = _load_batch_state(self.store.before(version)) or initial_state
        if n_examples:
            scored_df = DenseModel(state.network, feature_names).transform(
                examples, "before"
            )
            state = self.regressor.train_epoch(
                state, examples, feature_names, n_examples
            )
            scored_df = DenseModel(state.network, feature_names).transform(
                scored_df, "after"
            )
            metrics_df = scored_df.agg(
                stddev_pop(LABEL).alias("mean_rmse"),
                rmse("before").alias("rmse_before"),
                rmse("after").alias("rmse_after"),
            )
            version.notes.update(metrics_df.first().asDict())
        if state:
            save_state(version, state)
        version.notes.update(
            n_examples=n_examples, examples_seen=state.examples_seen if state else 0
        )
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _PROGRESS.items()
        )
        progress = [(version.number, *map(version.notes.get, _PROGRESS))]
        version.write(
            progress=create_small_df(
                version.spark, progress, f"batch_id bigint, {columns_ddl}"
            )
        )

    def predictor(self) -> Predictor:
        """Return a predictor using the network from the last completed batch."""
        features = FeatureSet.load(self._features.current())
        state = _load_batch_state(self.store.batches.latest())
        model = DenseModel(state.network, features.names) if state else UntrainedModel()
        return Predictor(features, model)

    def read(self) -> DataFrame:
        """Return per-batch example counts and the RMSE of the batch-mean baseline and the network.

        `rmse_before` is measured before training on the batch, so it is a held-out error.
        """
        return self.store.appended("progress").orderBy("batch_id")
