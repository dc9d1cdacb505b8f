"""Retrain after each data delivery and promote the new model only if it performs better.

All artifacts are stored under one folder::

    user_features/  business_features/  ratings/    state tables, updated by each delivery
    models/initial/  models/DELIVERY/               predictors, each with its own feature profiles
    verdicts/DELIVERY/                              candidate vs. current model evaluation
    published/                                      pointer to the current model

Each stage publishes its output and is skipped if it exists, so an interrupted run is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starcast.concurrency import map_concurrently, run_concurrently
from starcast.features import businesses, users
from starcast.features.profiles import FULL_FEATURES, FeatureSet, FeatureProfile
from starcast.functions.metrics import rmse
from starcast.jobs.deliveries import BusinessFeatureTables, RatingLog, UserFeatureTables
from starcast.models.base import Regressor
from starcast.models.boosted import BoostedTrees
from starcast.models.predictor import Predictor
from starcast.models.training import TrainingSet
from starcast.operators.frames import fingerprint, create_small_df
from starcast.sources.site import Site
from starcast.storage.versions import Version, VersionedFolder

INITIAL = "initial"


class ModelStore:
    """Stores a site's models and tracks which one is published."""

    def __init__(
        self, spark: SparkSession, folder: str, regressor: Regressor = BoostedTrees()
    ):
        self.spark = spark
        self.folder = folder
        self.regressor = regressor
        self._published = VersionedFolder(spark, f"{folder}/published")
        self._ratings = RatingLog(spark, f"{folder}/ratings")
        self._state = (
            UserFeatureTables(spark, f"{folder}/user_features"),
            BusinessFeatureTables(spark, f"{folder}/business_features"),
            self._ratings,
        )

    def model_folder(self, name: str) -> str:
        """Return the path of the named model."""
        return f"{self.folder}/models/{name}"

    def published_name(self) -> str:
        """Return the name of the published model, defaulting to the initial model."""
        latest = self._published.latest()
        return latest.notes["model"] if latest else INITIAL

    def published_folder(self) -> str | None:
        """Return the path of the published model, or None if no model has been published."""
        latest = self._published.latest()
        return self.model_folder(latest.notes["model"]) if latest else None

    def retrain(self, site: Site, delivery_df: DataFrame) -> DataFrame:
        """Apply a delivery, train a candidate, and promote it if its validation RMSE is lower.

        The first call also trains the initial model on the site export. Returns one row each for
        the `current` and the `candidate` model.
        """
        delivery_id = fingerprint(delivery_df)
        initial_ratings = site.ratings("train")
        map_concurrently(self.spark, lambda tables: tables.create(site), self._state)

        def get_initial_state() -> list[Version]:
            return [tables.versions.version(1) for tables in self._state]

        def fit_candidate() -> None:
            state = map_concurrently(
                self.spark,
                lambda tables: tables.apply(delivery_df, delivery_id),
                self._state,
            )
            self._fit(delivery_id, state, self._ratings.after(initial_ratings))

        run_concurrently(
            self.spark,
            lambda: self._fit(INITIAL, get_initial_state(), initial_ratings),
            fit_candidate,
        )
        evaluation = self._stage(
            f"{self.folder}/verdicts/{delivery_id}",
            lambda version: self._judge(
                self.published_name(), delivery_id, site.ratings("val"), version
            ),
        )
        self._switch(delivery_id, evaluation.notes["winner"])
        return evaluation.read("report")

    def _stage(self, folder: str, write_output: Callable[[Version], None]) -> Version:
        versions = VersionedFolder(self.spark, folder)
        if existing := versions.latest():
            return existing
        with versions.publish() as version:
            write_output(version)
        return version

    def _fit(self, name: str, state: list[Version], ratings: DataFrame) -> None:
        def fit_and_save(version: Version) -> None:
            profiles = tuple(
                map(FeatureProfile.load, state, (users.KEY, businesses.KEY))
            )
            training_set = TrainingSet.build(
                FeatureSet(FULL_FEATURES, profiles), ratings
            )
            training_set.fit(self.regressor).save(version)
            version.notes["n_train"] = training_set.examples.count()

        self._stage(self.model_folder(name), fit_and_save)

    def _judge(
        self, current: str, candidate: str, validation_df: DataFrame, version: Version
    ) -> None:
        """Compare two models, each with its own features, on the ratings that both can score."""
        model_names = {"current": current, "candidate": candidate}
        folders = [self.model_folder(name) for name in model_names.values()]
        predictors = map_concurrently(
            self.spark, lambda path: Predictor.load(self.spark, path), folders
        )
        current_df, candidate_df = (
            predictor.score(validation_df.dropna(subset="stars"))
            .filter("complete")
            .select("file_pos", "stars", col("prediction").alias(role))
            for role, predictor in zip(model_names, predictors)
        )
        joined_df = current_df.join(candidate_df.drop("stars"), "file_pos")
        n_val, current_rmse, candidate_rmse = joined_df.agg(
            count("*"), *map(rmse, model_names)
        ).first()
        improved = (
            current_rmse is not None
            and candidate_rmse is not None
            and candidate_rmse < current_rmse
        )
        model_versions = (
            VersionedFolder(self.spark, folder).current() for folder in folders
        )
        current_n_train, candidate_n_train = (
            model.notes["n_train"] for model in model_versions
        )
        report = create_small_df(
            self.spark,
            [
                ("current", current_n_train, n_val, current_rmse, not improved),
                ("candidate", candidate_n_train, n_val, candidate_rmse, improved),
            ],
            "model string, n_train bigint, n_val bigint, rmse double, published boolean",
        )
        version.write(report=report)
        version.notes.update(model_names, winner=candidate if improved else current)

    def _switch(self, delivery_id: str, winner: str) -> None:
        """Publish the winner in a single new version, unless the delivery was already processed."""
        latest = self._published.latest()
        processed_ids = latest.notes["deliveries"] if latest else []
        if delivery_id not in processed_ids:
            with self._published.publish() as version:
                version.notes.update(
                    model=winner, deliveries=[*processed_ids, delivery_id]
                )
