"""Data quality checks for rows that can't be used to build features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starcast.concurrency import run_concurrently
from starcast.features import businesses, users
from starcast.functions.nulls import all_not_null
from starcast.operators.frames import union_all
from starcast.operators.keyed import count_per_key, lookup
from starcast.operators.salting import salted_lookups
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.storage.scratch import materialize


def unscorable(pairs: DataFrame, site: Site) -> DataFrame:
    """Return the pairs that would lack any of the ten features, with the first matching `reason`.

    Photos, tips and check-ins default to 0, so those tables are not read. No scaling is performed.
    """
    user_attrs = users.attributes(site.table("user_profiles"))
    user_status = lookup(
        user_attrs.select(
            users.KEY, all_not_null(user_attrs.columns).alias("user_filled")
        ),
        count_per_key(users.KEY, n_reviews=site.table("reviews")),
        users.KEY,
    )
    business_status = businesses.attributes(site.table("business_profiles")).select(
        businesses.KEY, all_not_null(["stars", "review_count"]).alias("business_filled")
    )
    known_users, known_businesses = run_concurrently(
        site.spark,
        lambda: materialize(user_status, "user-status"),
        lambda: materialize(business_status, "business-status"),
    )
    reason = (
        when(~all_not_null(PAIR), "null_id")
        .when(isnull("user_filled"), "unknown_user")
        .when(isnull("business_filled"), "unknown_business")
        .when(isnull("n_reviews"), "no_review")
        .when(~(col("user_filled") & col("business_filled")), "null_attribute")
    )
    joined = salted_lookups(pairs, user_id=known_users, business_id=known_businesses)
    return joined.select(*pairs.columns, reason.alias("reason")).dropna(subset="reason")


def count_orphans(activity: DataFrame, population: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the activity rows whose key is null or missing from `population`.

    Both tables are aggregated by key in a single shuffle, so a hot orphan key reduces to one row.
    """
    counts_by_key = (
        union_all(
            [
                activity.select(key, lit(1).alias("n")),
                population.select(key, lit(1).alias("listed")),
            ]
        )
        .groupBy(key)
        .agg(count("n").alias("n"), count("listed").alias("listed"))
    )
    n = col("n")
    is_orphan = isnotnull(key) & (col("listed") == 0)
    return counts_by_key.agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(isnull(key), n)).alias("n_null"),
        F.sum(when(is_orphan, n)).alias("n_orphan"),
        count_if(is_orphan).alias("n_orphan_ids"),
        F.min(when(is_orphan, struct(-n, key)))[key].alias("top_orphan_id"),
        F.max(when(is_orphan, n)).alias("top_orphan_rows"),
    ).fillna(0)
