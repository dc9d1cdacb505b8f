"""Queries for preparing ratings and backtesting without temporal data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.features.history import with_history
from starcast.jobs import experiments, rating_files
from starcast.operators.frames import union_with_label
from starcast.sources.ratings import read_unordered_ratings
from starcast.sources.site import Site
from starcast.sources.tables import read_table, table_path
from starcast.storage.scratch import leaves_only_its_result, scratch_path


def build_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back training and validation files, holding out each user's latest review."""
    paths = {dataset: scratch_path(spark, dataset) for dataset in ("train", "val")}
    rating_files.split_reviews(spark, table_path(data_dir, "reviews"), *paths.values())
    return union_with_label(
        "dataset",
        {name: read_unordered_ratings(spark, path) for name, path in paths.items()},
    )


def rating_core_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-core: the largest training subset with 10+ ratings per user and business."""
    ratings_path = Site(spark, data_dir).ratings_path("train")
    return rating_files.extract_core(
        spark, ratings_path, scratch_path(spark, "core")
    ).read("core")


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time user and business review counts, mean stars and tip counts to reviews."""
    return with_history(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "tips")
    )


@leaves_only_its_result
def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boosted tree error on each year's reviews, using only prior data."""
    output_dir = scratch_path(spark, "backtest")
    return experiments.backtest(features_as_of(spark, data_dir), output_dir).read(
        "report"
    )
