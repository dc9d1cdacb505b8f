"""Queries that join features to ratings and unrated pairs and profile the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.features import audits, statistics
from starcast.features.profiles import (
    FULL_FEATURES,
    business_only_features,
    build_extended_features,
    full_features,
)
from starcast.sources.site import Site
from starcast.storage.scratch import materialize, scratch_path
from starcast.storage.versions import VersionedFolder


def features_business(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join the business's scaled stars and review count to every rating and pair."""
    site = Site(spark, data_dir)
    return business_only_features(site).attach(site.all_ratings(), strict)


def features_full(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join the 10 scaled features to all ratings and pairs and save them partitioned by dataset."""
    site = Site(spark, data_dir)
    features_df = full_features(site).attach(site.all_ratings(), strict)
    with VersionedFolder(spark, scratch_path(spark, "features")).publish() as version:
        version.write_table("features", features_df, "dataset")
    return version.read("features").select(*features_df.columns)


def features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 features plus business index, open days and user rating variance."""
    site = Site(spark, data_dir)
    return build_extended_features(site).attach(site.all_ratings()).drop("complete")


def features_mean_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with population means so that every pair can be scored."""
    site = Site(spark, data_dir)
    return full_features(site).attach_mean_filled(site.all_ratings())


def unscorable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ratings and pairs with missing features and return them with the reason."""
    site = Site(spark, data_dir)
    unscorable_df = audits.unscorable(site.all_ratings().drop("stars"), site)
    output = VersionedFolder(spark, scratch_path(spark, "unscorable"))
    return output.publish_tables(quarantine=unscorable_df).read("quarantine")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the 10 features and `stars` on the training set."""
    site = Site(spark, data_dir)
    columns = [*FULL_FEATURES, "stars"]
    examples_df = full_features(site).examples(site.ratings("train")).select(*columns)
    return statistics.compute_correlations(
        materialize(examples_df, "examples"), columns
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training and validation histograms with 10 equal-width bins."""
    site = Site(spark, data_dir)
    features_df = full_features(site).attach(site.all_ratings())
    return statistics.compute_histograms(features_df.filter("complete"), FULL_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles and tail percentiles on the training set."""
    site = Site(spark, data_dir)
    features_df = full_features(site).attach(site.ratings("train"))
    return statistics.approximate_quantiles(
        features_df.filter("complete"), FULL_FEATURES
    )
