"""Queries with one row per user, business or feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.concurrency import run_concurrently
from starcast.features import audits, businesses, profiles, users
from starcast.operators.frames import union_with_label
from starcast.operators.numbering import dense_index
from starcast.operators.scaling import ranges_table, with_scaled
from starcast.sources.site import Site
from starcast.storage.scratch import materialize, scratch_path
from starcast.storage.versions import VersionedFolder


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's latest stars and review count, and its number of profile versions."""
    return businesses.attributes(Site(spark, data_dir).table("business_profiles"))


def user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest average stars, review count, vote total and join year."""
    return users.attributes(Site(spark, data_dir).table("user_profiles"))


def business_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos, tips and check-in slots per business, defaulting to 0."""
    measures_df = businesses.measures(Site(spark, data_dir))
    return measures_df.select("business_id", "n_photos", "n_tips", "checkin_slots")


def tips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips for each user who has written a review."""
    site = Site(spark, data_dir)
    return users.get_author_tip_counts(
        users.activity(site.table("reviews"), site.table("tips"))
    )


def business_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days with listed opening hours per business, raw and scaled."""
    open_days_df = businesses.open_days(
        Site(spark, data_dir).table("business_profiles")
    )
    return with_scaled(materialize(open_days_df, "open-days"), scaled="open_days")


def user_rating_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's rating variance around their profile average, raw and scaled."""
    reviews_df = Site(spark, data_dir).table("reviews")
    variance_df = users.compute_rating_variance(
        reviews_df, user_attributes(spark, data_dir)
    )
    return with_scaled(materialize(variance_df, "variances"), scaled="variance")


def business_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business a consecutive index in ID order, raw and scaled."""
    index_df = dense_index(
        Site(spark, data_dir).table("business_profiles"), "business_id"
    )
    return with_scaled(index_df, scaled="idx")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min-max scaling range of each of the ten features over its own population."""
    site = Site(spark, data_dir)
    user_measures_df = users.measures(site)
    business_measures_df = businesses.measures(site)
    user_ranges, business_ranges = run_concurrently(
        spark,
        lambda: profiles.compute_feature_ranges(
            user_measures_df, profiles.USER_FEATURES
        ),
        lambda: profiles.compute_feature_ranges(
            business_measures_df, profiles.BUSINESS_FEATURES
        ),
    )
    return ranges_table(spark, user_ranges | business_ranges)


def _published(profile: profiles.FeatureProfile) -> DataFrame:
    spark = profile.table.sparkSession
    with VersionedFolder(spark, scratch_path(spark, "profile")).publish() as version:
        profile.save(version)
    return profiles.FeatureProfile.load(version, profile.key).table


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five scaled features of each business to a table and return it."""
    return _published(
        profiles.build_business_profile(businesses.measures(Site(spark, data_dir)))
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five scaled features of each user to a table and return it."""
    return _published(
        profiles.build_user_profile(users.measures(Site(spark, data_dir)))
    )


def orphan_activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos, tips and check-ins excluded from the features due to a null or unmatched ID."""
    site = Site(spark, data_dir)
    foreign_keys = [
        ("photos", "business_id", "business_profiles"),
        ("tips", "business_id", "business_profiles"),
        ("checkins", "business_id", "business_profiles"),
        ("tips", "user_id", "reviews"),
    ]
    orphan_counts = {
        f"{table}.{key}": audits.count_orphans(
            site.table(table), site.table(parent_table), key
        )
        for table, key, parent_table in foreign_keys
    }
    return union_with_label("link", orphan_counts)
