"""Queries for the rating matrix and collaborative filtering (CF) models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from starcast.collaborative import neighbours, ratings, similarity, suggestions
from starcast.collaborative.biases import AlternatingBiases
from starcast.collaborative.factors import FactorModel, ALSFactorizer
from starcast.collaborative.item_model import ItemModel
from starcast.collaborative.ratings import SIDES, RatingMatrix
from starcast.features import businesses
from starcast.jobs import evaluation, predict
from starcast.operators.frames import union_with_label
from starcast.sources.site import Site
from starcast.storage.scratch import leaves_only_its_result, materialize, scratch_path
from starcast.storage.versions import VersionedFolder


def _averaged_ratings(site: Site) -> DataFrame:
    totals_df = ratings.aggregate_pair_totals(site.unordered_ratings("train"))
    return materialize(ratings.average_pair_ratings(totals_df), "ratings")


def _matrix(site: Site) -> RatingMatrix:
    return RatingMatrix.from_rows(site.unordered_ratings("train"))


def _fit_item_model(site: Site) -> ItemModel:
    return ItemModel.fit(site.unordered_ratings("train"))


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business, user and global mean training ratings, counting each pair once."""
    ratings_df = _averaged_ratings(Site(spark, data_dir))
    means = {side: ratings.compute_entity_means(ratings_df, side) for side in SIDES}
    means["global"] = ratings_df.agg(lit(""), count("*"), avg("rating"))
    columns = ("entity_id", "n", "mean_stars")
    return union_with_label(
        "kind", {kind: df.toDF(*columns) for kind, df in means.items()}
    )


def rating_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix's sparsity and skew, and the cost of its high-degree IDs."""
    ratings_df = _averaged_ratings(Site(spark, data_dir))
    return union_with_label(
        "kind",
        {side: ratings.compute_degree_distribution(ratings_df, side) for side in SIDES},
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each business."""
    return ratings.estimate_distinct_raters(
        Site(spark, data_dir).unordered_ratings("train")
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson similarity for businesses sharing at least three users and save the model."""
    ratings_path = Site(spark, data_dir).ratings_path("train")
    model_dir = scratch_path(spark, "model")
    predict.train_item_model(spark, ratings_path, model_dir)
    model = ItemModel.load(spark, model_dir)
    return similarity.with_business_ids(model.similarities, model.matrix)


@leaves_only_its_result
def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each business."""
    model = _fit_item_model(Site(spark, data_dir))
    return neighbours.with_neighbour_ids(
        neighbours.nearest(model.similarities), model.matrix
    )


def approx_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `item_neighbours`, at lower cost when high-degree users dominate."""
    matrix = _matrix(Site(spark, data_dir))
    return neighbours.with_neighbour_ids(
        neighbours.ApproximateNeighbours().find(matrix), matrix
    )


def predict_ratings_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-based CF prediction and its basis for each validation pair."""
    train_path, pairs_path = map(Site(spark, data_dir).ratings_path, ("train", "val"))
    output_dir = scratch_path(spark, "predictions")
    version = predict.predict_by_similar_items(
        spark, train_path, pairs_path, output_dir
    )
    return version.read("scored").drop("stars")


def item_cf_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's ratings used in each item-based CF prediction, with their weights."""
    site = Site(spark, data_dir)
    return _fit_item_model(site).explain(site.ratings("val"), keep=["file_pos"])


@leaves_only_its_result
def item_cf_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation error and coverage by neighbourhood size and minimum overlap."""
    site = Site(spark, data_dir)
    return _fit_item_model(site).sweep(
        site.ratings("val"), ks=(5, 10, 20, 50), min_commons=(3, 5, 10)
    )


def item_cf_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated businesses by item-based CF score."""
    return suggestions.recommend_top_n(_fit_item_model(Site(spark, data_dir)))


@leaves_only_its_result
def top_n_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for `item_cf_top_n` against positive validation ratings."""
    validation_df = Site(spark, data_dir).ratings("val")
    return suggestions.compute_hit_rates(item_cf_top_n(spark, data_dir), validation_df)


@leaves_only_its_result
def prediction_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item-based CF predictions by absolute error, in one-star bands."""
    site = Site(spark, data_dir)
    return evaluation.compute_error_bands(
        _fit_item_model(site).predict(site.ratings("val"), keep=["stars"])
    )


@leaves_only_its_result
def error_by_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item-based CF error by user rating count and fallback to measure cold-start impact."""
    site = Site(spark, data_dir)
    model = _fit_item_model(site)
    predictions_df = model.predict(site.ratings("val"), keep=["user_id", "stars"])
    return evaluation.compute_error_by_history(predictions_df, model.matrix)


@leaves_only_its_result
def worst_predicted_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 businesses that contribute most to item-based CF validation error."""
    site = Site(spark, data_dir)
    predictions_df = _fit_item_model(site).predict(
        site.ratings("val"), keep=["business_id", "stars"]
    )
    return evaluation.top_businesses_by_error(
        predictions_df, businesses.names(site.table("business_profiles"))
    )


@leaves_only_its_result
def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings as the global mean plus user and business biases."""
    site = Site(spark, data_dir)
    return (
        AlternatingBiases()
        .fit(_matrix(site))
        .predict(site.ratings("val").drop("stars"))
    )


@leaves_only_its_result
def latent_factor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-10 ALS model, save its factor tables and predict validation ratings."""
    site = Site(spark, data_dir)
    with VersionedFolder(spark, scratch_path(spark, "factors")).publish() as version:
        ALSFactorizer().fit(_matrix(site)).save(version)
    return FactorModel.load(version).predict(site.ratings("val").drop("stars"))
