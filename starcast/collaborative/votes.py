"""Generate candidates by joining neighbour lists to user ratings and aggregating the votes.

Each rating contributes one vote per entry in its business's neighbour list. Copying the list for
every rating would inflate the data twentyfold. Since users mostly rate businesses near one another,
users with similar businesses are assigned to the same home cluster (`home`), and each list is
shuffled once per cluster that needs it.

Clusters only affect partitioning. In the worst case, a list is still copied once per rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    get,
    shiftright,
    size,
    sort_array,
)

from starcast.collaborative.item_model import ItemModel
from starcast.collaborative.neighbours import billionths, nearest
from starcast.collaborative.ratings import CELL, RatingMatrix
from starcast.operators.frames import union_all
from starcast.operators.keyed import lookup
from starcast.operators.lists import collect_arrays, explode_arrays, estimate_task_count
from starcast.operators.salting import HotKeys, hash_salt, salted_lookup, salted_lookups
from starcast.storage.scratch import materialize_compact

HOME_CLUSTER_COL = "home"

RATINGS_PER_TASK = 40_000
RATINGS_PER_SENDER = 1_000_000
CLUSTERS_PER_TASK = 4
MIN_CLUSTER_RATINGS = 256


def generate_candidates(
    model: ItemModel, users: DataFrame, businesses: DataFrame, max_user_n_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidates for regular users and for heavy users (None if there are no heavy users).

    Each candidate has `n_sources`, the sources' weighted mean `deviation`, and the non-key columns
    of `users` and `businesses`, which are materialized tables keyed by `user_no` and `business_no`.
    Rows with the same `home` and user share a partition. A regular user has one home cluster,
    while a heavy user's candidates are salted across many.
    """
    matrix = model.matrix
    user_cols = users.drop("user_no").columns
    candidate_cols = businesses.drop("business_no").columns
    neighbour_lists = _build_neighbour_lists(model, businesses)
    is_regular_user = col("user_n") <= max_user_n_per_task
    clustered_users = _assign_home_clusters(
        matrix.entries.filter(is_regular_user), neighbour_lists, users
    )
    votes = _explode_votes(
        _join_lists_by_cluster(clustered_users, neighbour_lists, matrix, user_cols),
        candidate_cols,
    )
    regular_candidates = _aggregate_votes(votes, user_cols, candidate_cols)
    if matrix.max_user_n <= max_user_n_per_task:
        return regular_candidates, None
    ratings = matrix.entries.filter(~is_regular_user).select(*CELL, "rating", "user_n")
    heavy_users = materialize_compact(
        matrix.users.filter(~is_regular_user).select("user_no"), "heavy"
    )
    heavy_user_attrs = materialize_compact(
        users.join(heavy_users, "user_no", "semi"), "heavy"
    )
    votes = _explode_votes(
        salted_lookups(ratings, user_no=heavy_user_attrs, business_no=neighbour_lists),
        candidate_cols,
    )
    votes = votes.withColumn(
        HOME_CLUSTER_COL, hash_salt(["neighbour_no"], "user_n", max_user_n_per_task)
    )
    return regular_candidates, _aggregate_votes(votes, user_cols, candidate_cols)


def _majority_label(labels: Column | str) -> Column:
    """Return the median label, which equals the majority label if there is one."""
    return get(sort_array(labels), shiftright(size(labels) - 1, 1))


def _build_neighbour_lists(model: ItemModel, businesses: DataFrame) -> DataFrame:
    """Build one row per business with its mean rating, neighbour arrays and `district`.

    Each business is included in its own list, so that this self-vote marks it for exclusion as a
    business the user has already rated.
    """
    top_neighbours = nearest(model.similarities).select(
        "business_no", "neighbour_no", billionths()
    )
    top_neighbours = materialize_compact(top_neighbours, "nearest")
    means = model.matrix.businesses.select("business_no", "business_mean")
    business_attrs = lookup(
        top_neighbours.select("business_no").distinct(), businesses, "business_no"
    )
    business_attrs = materialize_compact(business_attrs, "listed")
    self_edges = business_attrs.select(
        "business_no", col("business_no").alias("neighbour_no")
    )
    neighbour_attrs = business_attrs.withColumnRenamed("business_no", "neighbour_no")
    edges = salted_lookup(
        union_all([self_edges, top_neighbours]), neighbour_attrs, "neighbour_no"
    )
    edges = edges.withColumn("neighbour_no", model.matrix.narrow("neighbour_no"))
    neighbour_lists = collect_arrays(edges.repartition("business_no"), "business_no")
    neighbour_lists = lookup(
        lookup(neighbour_lists, means, "business_no"),
        model.matrix.districts(),
        "business_no",
    )
    return materialize_compact(neighbour_lists, "neighbours")


def _assign_home_clusters(
    entries: DataFrame, neighbour_lists: DataFrame, users: DataFrame
) -> DataFrame:
    """Materialize one row per user, with their ratings as arrays and their majority district as `home`.

    A business without a neighbour list appears in no other list either, so its ratings can be
    dropped: they neither produce nor exclude candidates.
    """
    districts = materialize_compact(
        neighbour_lists.select("business_no", "district"), "districts"
    )
    ratings = salted_lookup(entries.select(*CELL, "rating"), districts, "business_no")
    ratings_by_user = collect_arrays(
        ratings.dropna(subset="district").repartition("user_no"), "user_no"
    )
    clustered_users = ratings_by_user.withColumn(
        HOME_CLUSTER_COL, _majority_label("district")
    ).drop("district")
    return materialize_compact(lookup(clustered_users, users, "user_no"), "homes")


def _join_lists_by_cluster(
    clustered_users: DataFrame,
    neighbour_lists: DataFrame,
    matrix: RatingMatrix,
    user_cols: Sequence[str],
) -> DataFrame:
    """Join each rating to its neighbour list, partitioned by `home`. Hot clusters are salted by user."""
    spark = clustered_users.sparkSession
    n_tasks = estimate_task_count(spark, matrix.n_ratings, RATINGS_PER_TASK)
    skew_threshold = max(
        MIN_CLUSTER_RATINGS, matrix.n_ratings // (CLUSTERS_PER_TASK * n_tasks)
    )
    hot_clusters = HotKeys.find(
        clustered_users, [HOME_CLUSTER_COL], F.sum(size("rating")), skew_threshold
    )
    clustered_users = hot_clusters.deal(clustered_users, ["user_no"]).withColumn(
        HOME_CLUSTER_COL, F.hash(HOME_CLUSTER_COL, *hot_clusters.salt)
    )

    popular_businesses = matrix.businesses.filter(col("business_n") > skew_threshold)
    hot_businesses = HotKeys.find(
        popular_businesses, ["business_no"], F.sum("business_n"), skew_threshold
    )
    join_keys = ["business_no", *hot_businesses.salt]
    n_join_tasks = estimate_task_count(spark, matrix.n_ratings, RATINGS_PER_SENDER)
    ratings = explode_arrays(
        clustered_users.select(HOME_CLUSTER_COL, *CELL, "rating"),
        ["business_no", "rating"],
    )
    raters = collect_arrays(
        hot_businesses.deal(ratings, [HOME_CLUSTER_COL]).repartition(
            n_join_tasks, *join_keys
        ),
        *join_keys,
        HOME_CLUSTER_COL,
    )
    replicated_lists = hot_businesses.repeat(
        neighbour_lists.drop("district")
    ).repartition(n_join_tasks, *join_keys)
    joined = raters.join(replicated_lists.hint("merge"), join_keys).drop(
        *hot_businesses.salt
    )

    # Shuffle each user's attributes only once, then copy them onto that user's ratings with a window.
    user_attrs = clustered_users.select(
        HOME_CLUSTER_COL, array("user_no").alias("user_no"), *user_cols
    )
    shuffled = explode_arrays(
        union_all([joined, user_attrs]).repartition(n_tasks, HOME_CLUSTER_COL),
        ["user_no", "rating"],
    )
    user_window = Window.partitionBy(HOME_CLUSTER_COL, "user_no")
    return shuffled.withColumns(
        {name: F.max(name).over(user_window) for name in user_cols}
    )


def _explode_votes(sources: DataFrame, candidate_cols: Sequence[str]) -> DataFrame:
    return explode_arrays(sources, ["neighbour_no", "billionths", *candidate_cols])


def _aggregate_votes(
    votes: DataFrame, user_cols: Sequence[str], candidate_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the votes per candidate and drop businesses the user has already rated."""
    weight = col("billionths")
    deviation = col("rating") - col("business_mean")
    aggregated = votes.groupBy(
        HOME_CLUSTER_COL, "user_no", "neighbour_no", *user_cols, *candidate_cols
    ).agg(
        (F.sum(weight * deviation) / F.sum(weight)).alias("deviation"),
        count("*").alias("n_sources"),
        bool_or(col("neighbour_no") == col("business_no")).alias("vetoed"),
    )
    candidates = aggregated.withColumn(
        "business_no", col("neighbour_no").cast("bigint")
    )
    return candidates.filter(~col("vetoed")).drop("vetoed", "neighbour_no")
