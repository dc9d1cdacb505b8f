"""Queries that predict ratings for the validation pairs from their features and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.concurrency import map_concurrently
from starcast.features.profiles import chosen_features, full_features
from starcast.jobs import evaluation, predict
from starcast.models.base import Regressor
from starcast.models.boosted import BoostedTrees
from starcast.models.dense import DenseRegressor
from starcast.models.linear import LeastSquares
from starcast.models.training import TrainingSet
from starcast.operators.frames import union_with_label
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.storage.scratch import leaves_only_its_result, scratch_path
from starcast.storage.versions import VersionedFolder


def build_training_set(site: Site, with_ids: bool = True) -> TrainingSet:
    """Build a training set from the site's training ratings and the ten features."""
    return TrainingSet.build(
        full_features(site), site.ratings("train"), with_ids=with_ids
    )


def _predict(
    spark: SparkSession,
    data_dir: str,
    method: predict.PredictionMethod,
    options: predict.RunOptions = predict.RunOptions(),
    shared_input: predict.TrainingInput | None = None,
) -> DataFrame:
    pairs_path = Site(spark, data_dir).ratings_path("val")
    output_path = scratch_path(spark, "predictions")
    version = predict.predict_ratings(
        spark, data_dir, pairs_path, output_path, method, options, shared=shared_input
    )
    return version.read("scored").select("file_pos", *PAIR, "prediction")


def predict_ratings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main prediction job: a dense network trained on the ten features for one epoch."""
    return _predict(spark, data_dir, predict.DENSE)


def predict_ratings_business_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a dense network trained on business stars and review count for two epochs."""
    return _predict(spark, data_dir, predict.DENSE_BUSINESS_ONLY)


def predict_ratings_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with gradient-boosted trees trained on the ten features."""
    return _predict(spark, data_dir, predict.BOOSTED)


def predict_ratings_boosted_business_only(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Predict with gradient-boosted trees trained on business stars and review count."""
    return _predict(spark, data_dir, predict.BOOSTED_BUSINESS_ONLY)


def predict_ratings_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from all thirteen features with a four-layer network and with twenty boosted trees.

    Each model's predictions are also written to a single named CSV file.
    """
    regressors = {
        "dense_network": DenseRegressor(hidden_layers=(128, 64, 32, 16)),
        "boosted_trees": BoostedTrees(n_trees=20),
    }
    shared_input = predict.TrainingInput.read(spark, data_dir, chosen_features)

    def train_and_predict(model_name: str) -> DataFrame:
        options = predict.RunOptions(csv_path=f"{scratch_path(spark, model_name)}.csv")
        method = predict.PredictionMethod(chosen_features, regressors[model_name])
        return _predict(spark, data_dir, method, options, shared_input)

    return union_with_label(
        "model",
        dict(zip(regressors, map_concurrently(spark, train_and_predict, regressors))),
    )


@leaves_only_its_result
def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with a least-squares regression on the ten features."""
    site = Site(spark, data_dir)
    scored_df = build_training_set(site).fit(LeastSquares()).score(site.ratings("val"))
    return scored_df.select("file_pos", *PAIR, "prediction")


@leaves_only_its_result
def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare network and boosted-tree predictions before saving and after reloading each model."""
    site = Site(spark, data_dir)
    training_set = build_training_set(site)

    def score_round_trip(regressor: Regressor) -> DataFrame:
        predictor = training_set.fit(regressor)
        model_folder = scratch_path(spark, "model")
        predict.publish_predictor(predictor, VersionedFolder(spark, model_folder))
        pairs_path = site.ratings_path("val")
        output_path = scratch_path(spark, "predictions")
        reloaded_df = predict.score_pairs(
            spark, model_folder, pairs_path, output_path
        ).read("scored")
        pairs_df = reloaded_df.select(
            "file_pos", *PAIR, col("prediction").alias("reloaded_prediction")
        )
        return predictor.score(pairs_df).select(
            "file_pos", *PAIR, "prediction", "reloaded_prediction"
        )

    dense_df, boosted_df = map_concurrently(
        spark, score_round_trip, [DenseRegressor(), BoostedTrees()]
    )
    return union_with_label(
        "model", {"dense_network": dense_df, "boosted_trees": boosted_df}
    )


@leaves_only_its_result
def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of four baseline predictors that need no training."""
    return evaluation.evaluate_baselines(Site(spark, data_dir))
