"""Queries that compare, tune and combine models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.collaborative import suggestions
from starcast.collaborative.item_model import ItemModel
from starcast.concurrency import run_concurrently
from starcast.jobs import experiments
from starcast.models.boosted import BoostedTrees
from starcast.plans.predictions import build_training_set
from starcast.sources.site import Site
from starcast.storage.scratch import leaves_only_its_result, scratch_path


@leaves_only_its_result
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the neural network, boosted trees and item-based CF on the same validation set."""
    site = Site(spark, data_dir)
    output_dir = scratch_path(spark, "comparison")
    training_set = build_training_set(site, with_ids=False)
    version = experiments.compare_models(training_set, site.ratings("val"), output_dir)
    return version.read("ranking")


@leaves_only_its_result
def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted tree validation error on 2, 10 and 13 features with fixed hyperparameters."""
    output_dir = scratch_path(spark, "feature-sets")
    return experiments.compare_feature_sets(Site(spark, data_dir), output_dir).read(
        "report"
    )


@leaves_only_its_result
def boosted_error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error after each of 50 boosting rounds."""
    site = Site(spark, data_dir)
    estimator = BoostedTrees(n_trees=50, max_depth=3)
    return experiments.compute_error_by_tree_count(
        build_training_set(site), site.ratings("val"), estimator
    )


@leaves_only_its_result
def boosted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation with 20 trees at depths 3, 5 and 7, then refit the best model."""
    training_set = build_training_set(Site(spark, data_dir))
    output_dir = scratch_path(spark, "cross-validation")
    return experiments.cross_validate_depth(training_set, output_dir).read("report")


@leaves_only_its_result
def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of each of the 10 features as its share of total error reduction."""
    return experiments.compute_feature_importance(
        build_training_set(Site(spark, data_dir))
    )


@leaves_only_its_result
def blend_trees_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each validation pair with a weighted blend of boosted trees and item-based CF."""
    site = Site(spark, data_dir)
    return experiments.blend_predictions(build_training_set(site), site.ratings("val"))


@leaves_only_its_result
def boosted_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 businesses per user by reranking item-based CF candidates with boosted trees."""
    site = Site(spark, data_dir)
    item_model, reranker = run_concurrently(
        spark,
        lambda: ItemModel.fit(site.unordered_ratings("train")),
        lambda: build_training_set(site, with_ids=False).fit(BoostedTrees()),
    )
    return suggestions.rerank(item_model, reranker)
