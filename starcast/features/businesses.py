"""Unscaled business features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starcast.functions.attributes import entry_count
from starcast.functions.numbers import finite_or_null
from starcast.operators.keyed import count_per_key, latest_per_key, join_counts
from starcast.sources.site import Site

KEY = "business_id"


def ids(profiles: DataFrame) -> DataFrame:
    """Return the distinct IDs of businesses that have a profile."""
    return profiles.select(KEY).distinct()


def attributes(profiles: DataFrame) -> DataFrame:
    """Return each business's latest `stars` and `review_count`, and its number of profile records."""
    records = profiles.select(
        KEY, "file_pos", finite_or_null("stars").alias("stars"), "review_count"
    )
    return latest_per_key(records, [KEY], n_versions=count("*")).drop("file_pos")


def names(profiles: DataFrame) -> DataFrame:
    """Return the `name` from each business's latest record."""
    return latest_per_key(profiles.select(KEY, "file_pos", "name"), [KEY]).drop(
        "file_pos"
    )


def _latest_entry_count(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    records = df.select(KEY, "file_pos", entry_count(df, input_col).alias(output_col))
    return latest_per_key(records, [KEY]).drop("file_pos")


def open_days(profiles: DataFrame) -> DataFrame:
    """Count the days with opening hours in each business's latest record."""
    return _latest_entry_count(profiles, "hours", "open_days")


def checkin_slots(checkins: DataFrame) -> DataFrame:
    """Count the hours of the week with visits in each business's latest check-in record."""
    return _latest_entry_count(checkins, "time", "checkin_slots")


def activity(photos: DataFrame, tips: DataFrame) -> DataFrame:
    """Return `n_photos` and `n_tips` for every business in either table, with or without a profile."""
    return count_per_key(KEY, n_photos=photos, n_tips=tips)


def measures(site: Site) -> DataFrame:
    """Return attributes, activity counts and check-in slots for every business with a profile."""
    return join_counts(
        attributes(site.table("business_profiles")),
        KEY,
        activity(site.table("photos"), site.table("tips")),
        checkin_slots(site.table("checkins")),
    )
