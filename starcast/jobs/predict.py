"""Jobs that predict ratings from a site's files, end to end or via a saved model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from starcast.collaborative.item_model import ItemModel
from starcast.concurrency import run_concurrently
from starcast.errors import StarcastError
from starcast.features.profiles import FeatureSet, business_only_features, full_features
from starcast.functions.nulls import all_not_null
from starcast.models.base import Regressor
from starcast.models.boosted import BoostedTrees
from starcast.models.dense import DenseRegressor
from starcast.models.linear import LeastSquares
from starcast.models.predictor import Predictor
from starcast.models.training import TrainingSet
from starcast.operators.frames import require_empty
from starcast.sources.predictions import export_predictions, publish_predictions
from starcast.sources.ratings import (
    PAIR,
    is_usable,
    read_ratings,
    read_unordered_ratings,
)
from starcast.sources.site import Site
from starcast.storage import files
from starcast.storage.scratch import short_lived_scratch
from starcast.storage.versions import Version, VersionedFolder


@dataclass(frozen=True)
class PredictionMethod:
    """A feature builder and the regressor to fit on its features."""

    build_features: Callable[[Site], FeatureSet]
    regressor: Regressor


DENSE = PredictionMethod(full_features, DenseRegressor())
DENSE_BUSINESS_ONLY = PredictionMethod(business_only_features, DenseRegressor(epochs=2))
BOOSTED = PredictionMethod(full_features, BoostedTrees())
BOOSTED_BUSINESS_ONLY = PredictionMethod(business_only_features, BoostedTrees())
LINEAR = PredictionMethod(full_features, LeastSquares())


@dataclass(frozen=True)
class RunOptions:
    """Options for handling invalid input and writing output.

    `strict` fails on any record that would be rejected. `fill_missing` imputes missing features
    with the population mean when scoring. `single_file` publishes one CSV file. `csv_path` also
    exports a CSV file to that exact path, which must not already exist.
    """

    strict: bool = False
    fill_missing: bool = False
    single_file: bool = False
    csv_path: str | None = None

    def check(self, spark: SparkSession) -> None:
        """Fail fast if `csv_path` already exists."""
        if self.csv_path and files.exists(spark, self.csv_path):
            raise StarcastError(f"{self.csv_path} exists already")

    def publish(self, scored: DataFrame, output: str, **tables: DataFrame) -> Version:
        """Publish the scored pairs and any additional tables using these options."""
        version = publish_predictions(
            scored, output, self.strict, self.single_file, **tables
        )
        if self.csv_path:
            export_predictions(version, self.csv_path)
        return version


@dataclass(frozen=True)
class TrainingInput:
    """A site's ratings with their features, and the tables of rejected input records."""

    training: TrainingSet
    unusable: dict[str, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_folder: str,
        build_features: Callable[[Site], FeatureSet],
        strict: bool = False,
        ratings_path: str | None = None,
    ) -> TrainingInput:
        """Build features and join them to the site's training ratings, or `ratings_path` if set."""
        site = Site(spark, input_folder, strict=strict)
        features = build_features(site)
        unreadable = site.unreadable_lines()
        unusable = {} if unreadable is None else {"unreadable": unreadable}
        ratings = read_ratings(spark, ratings_path or site.ratings_path("train"))
        training = TrainingSet.build(features, ratings, strict)
        return cls(training, {**unusable, "quarantine": training.quarantine})


def predict_ratings(
    spark: SparkSession,
    input_folder: str,
    pairs_path: str,
    output: str,
    method: PredictionMethod = DENSE,
    options: RunOptions = RunOptions(),
    ratings_path: str | None = None,
    shared: TrainingInput | None = None,
) -> Version:
    """Build the features, fit the model, score the pairs and publish the predictions.

    Training ratings are read from the input folder unless `ratings_path` is set. Runs that differ
    only in their model can load the ratings and features once and pass them as `shared`.
    """
    options.check(spark)
    with short_lived_scratch(spark):
        inputs = shared or TrainingInput.read(
            spark, input_folder, method.build_features, options.strict, ratings_path
        )
        predictor = inputs.training.fit(method.regressor)
        scored = predictor.score(read_ratings(spark, pairs_path), options.fill_missing)
        return options.publish(scored, output, **inputs.unusable)


def train_model(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    method: PredictionMethod = DENSE,
    strict: bool = False,
    ratings_path: str | None = None,
) -> Version:
    """Fit a model and publish it with its scaled profiles, for `score_pairs` to use later."""
    with short_lived_scratch(spark):
        inputs = TrainingInput.read(
            spark, input_folder, method.build_features, strict, ratings_path
        )
        predictor = inputs.training.fit(method.regressor)
        return publish_predictor(
            predictor, VersionedFolder(spark, model_folder), **inputs.unusable
        )


def publish_predictor(
    predictor: Predictor, folder: VersionedFolder, **tables: DataFrame
) -> Version:
    """Publish a fitted predictor, and any tables that document its training."""
    with folder.publish() as version:
        run_concurrently(
            folder.spark,
            lambda: predictor.save(version),
            lambda: version.write(**tables),
        )
    return version


def score_pairs(
    spark: SparkSession,
    model_folder: str,
    pairs_path: str,
    output: str,
    options: RunOptions = RunOptions(),
) -> Version:
    """Score pairs with a saved model, without reading the training ratings or the site's files."""
    options.check(spark)
    predictor = Predictor.load(spark, model_folder)
    with short_lived_scratch(spark):
        scored = predictor.score(read_ratings(spark, pairs_path), options.fill_missing)
        return options.publish(scored, output)


def predict_by_similar_items(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    output: str,
    options: RunOptions = RunOptions(),
) -> Version:
    """Score every pair with item-based collaborative filtering, which needs only the ratings."""
    reason = when(all_not_null(PAIR), "missing_label").otherwise("missing_id")
    options.check(spark)
    with short_lived_scratch(spark):
        ratings = read_ratings(spark, ratings_path)
        quarantine = ratings.filter(~is_usable()).withColumn("reason", reason)
        if options.strict:
            require_empty(quarantine, "some training ratings can't be used")
        scored = ItemModel.fit(ratings).predict(read_ratings(spark, pairs_path))
        return options.publish(scored, output, quarantine=quarantine)


def train_item_model(
    spark: SparkSession, ratings_path: str, model_folder: str, for_streams: bool = False
) -> Version:
    """Publish the averaged ratings, their means and the similarities, for `ItemModel.load`.

    `for_streams` sorts the tables, at extra write cost, so that micro-batches scan less data.
    """
    ratings = read_unordered_ratings(spark, ratings_path)
    with short_lived_scratch(spark), VersionedFolder(
        spark, model_folder
    ).publish() as version:
        if for_streams:
            ItemModel.fit(ratings).save_sorted(version)
        else:
            ItemModel.fit(ratings, store=version.store)
    return version
