"""Cluster businesses rated by the same users, such as those in one town, into districts.

Businesses in a `district` need mostly the same data, so it can be shuffled once per district.
Districts only control partitioning and never affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    pmod,
    struct,
    when,
    xxhash64,
)

from starcast.operators.keyed import lookup
from starcast.operators.salting import HotKeys, salted_lookup
from starcast.storage.scratch import materialize_compact

CO_RATINGS_PER_DISTRICT = 1_000_000

# Businesses and users above these thresholds span many clusters and carry no locality signal.
MAX_LOCAL_RATERS = 10_000
MAX_LOCAL_SHARE = 0.01
MAX_VOTER_RATINGS = 512

VOTES_PER_BUSINESS = 40
OWN_VOTE_WEIGHT = 0.125


def cluster_businesses(
    entries: DataFrame, businesses: DataFrame, n_ratings: int
) -> DataFrame:
    """Return a materialized `business_no` to `district` mapping, salting oversized districts.

    Businesses are grouped by their anchor's anchor, which merges the clusters that form around
    popular businesses in the same area.
    """
    is_local = col("business_n") <= min(MAX_LOCAL_RATERS, MAX_LOCAL_SHARE * n_ratings)
    anchors = _find_anchors(
        entries.filter(is_local & col("user_n").between(2, MAX_VOTER_RATINGS))
    )
    with_anchors = lookup(businesses, anchors, "business_no").select(
        "business_no",
        coalesce("anchor", "business_no").alias("anchor"),
        ceil(col("business_n") * (col("mean_user_n") - 1) / 2).alias("co_ratings"),
    )
    with_anchors = materialize_compact(with_anchors, "anchors")
    centres = with_anchors.select("business_no", "anchor").toDF("anchor", "centre")
    with_centres = salted_lookup(with_anchors, centres, "anchor")
    hot_keys = HotKeys.find(
        with_centres, ["centre"], F.sum("co_ratings"), CO_RATINGS_PER_DISTRICT
    )
    salted = hot_keys.deal(with_centres, ["business_no"])
    district = F.hash("centre", *hot_keys.salt)
    return materialize_compact(
        salted.select("business_no", district.alias("district")), "districts"
    )


def _find_anchors(entries: DataFrame) -> DataFrame:
    """Choose each business's `anchor` by a weighted vote among a sample of its users.

    Each user votes for the most popular business they rated. Votes for the business itself are
    down-weighted so that popular businesses don't end up in singleton clusters.
    """
    is_sampled = (
        pmod(xxhash64("user_no", "business_no"), "business_n") < VOTES_PER_BUSINESS
    )
    voters = entries.groupBy("user_no", "user_n").agg(
        F.max(struct("business_n", "business_no"))["business_no"].alias("anchor"),
        collect_list(when(is_sampled, col("business_no"))).alias("rated"),
    )
    votes = voters.select(explode("rated").alias("business_no"), "anchor", "user_n")
    weight = when(col("anchor") == col("business_no"), OWN_VOTE_WEIGHT).otherwise(1.0)
    return (
        votes.repartition("business_no")
        .groupBy("business_no", "anchor")
        .agg(count("*").alias("n"), F.sum("user_n").alias("user_n"))
        .groupBy("business_no")
        .agg(
            F.max(struct(weight * col("n"), "anchor"))["anchor"].alias("anchor"),
            (F.sum("user_n") / F.sum("n")).alias("mean_user_n"),
        )
    )
