"""Unscaled user features. An author is a user who has written at least one review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, var_pop, when

from starcast.functions.attributes import leading_year, vote_total
from starcast.functions.numbers import finite_or_null
from starcast.operators.keyed import count_per_key, latest_per_key, lookup
from starcast.sources.site import Site

KEY = "user_id"


def extract_profile_attributes(profiles: DataFrame) -> DataFrame:
    """Extract the attributes and `file_pos` from every profile record."""
    votes = vote_total().alias("votes")
    join_year = leading_year("yelping_since").alias("join_year")
    return profiles.select(
        KEY, "file_pos", "average_stars", "review_count", votes, join_year
    )


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's latest attributes and `file_pos`. Supports batch and streaming input."""
    records = extract_profile_attributes(profiles).withColumn(
        "average_stars", finite_or_null("average_stars")
    )
    return latest_per_key(records, [KEY])


def attributes(profiles: DataFrame) -> DataFrame:
    """Return each user's latest `average_stars`, `review_count`, `votes` and `join_year`."""
    return get_latest_profiles(profiles).drop("file_pos")


def activity(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Return `n_reviews` and `n_tips` for every user in either table, with or without a profile."""
    return count_per_key(KEY, n_reviews=reviews, n_tips=tips)


def get_author_tip_counts(user_activity: DataFrame) -> DataFrame:
    """Return `n_tips` for every author. Other users' tips are excluded from the feature."""
    return user_activity.filter(col("n_reviews") > 0).select(KEY, "n_tips")


def combine_attributes_and_tips(
    user_attrs: DataFrame, user_activity: DataFrame
) -> DataFrame:
    """Full outer join the user attributes with the author tip counts.

    Authors without a profile are kept, with a null `has_profile`, because their tip counts
    contribute to the scaling range.
    """
    users_with_profile = user_attrs.withColumn("has_profile", lit(True))
    return users_with_profile.join(get_author_tip_counts(user_activity), KEY, "full")


def measures(site: Site) -> DataFrame:
    """Return attributes and tip counts for every user who has a profile or has written a review."""
    return combine_attributes_and_tips(
        attributes(site.table("user_profiles")),
        activity(site.table("reviews"), site.table("tips")),
    )


def compute_rating_variance(reviews: DataFrame, user_attrs: DataFrame) -> DataFrame:
    """Compute the `variance` of each author's `n` review ratings around their profile average.

    Reviews are aggregated before the join: the sum of squared deviations from any centre equals
    that from the sample mean, plus `n` times the squared difference between the two.
    """
    review_stats = (
        reviews.select(KEY, finite_or_null("stars").alias("stars"))
        .dropna(subset=KEY)
        .groupBy(KEY)
        .agg(
            count("stars").alias("n"),
            avg("stars").alias("own_mean"),
            var_pop("stars").alias("own_variance"),
        )
    )
    n = col("n")
    mean_diff = col("own_mean") - col("average_stars")
    variance = when(n >= 2, n * (col("own_variance") + mean_diff * mean_diff) / (n - 1))
    return lookup(review_stats, user_attrs, KEY).select(
        KEY, "n", variance.alias("variance")
    )
