"""Top-N recommendations of businesses that a user hasn't rated yet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    signum,
    when,
)

from starcast.collaborative.item_model import ItemModel
from starcast.collaborative.ratings import CELL, SIDES
from starcast.collaborative.votes import HOME_CLUSTER_COL, generate_candidates
from starcast.concurrency import map_concurrently
from starcast.functions.nulls import all_not_null
from starcast.functions.numbers import round_half_up
from starcast.models.predictor import Predictor
from starcast.operators.frames import aggregate_to_rows, union_all, with_columns_once
from starcast.operators.keyed import lookup, top_per_key
from starcast.operators.sieve import apply_bloom_filter
from starcast.sources.ratings import PAIR, is_usable
from starcast.storage.scratch import materialize_compact

SUGGESTIONS = 10
MAX_USER_N_PER_TASK = 4096


def candidates(
    model: ItemModel, max_user_n_per_task: int = MAX_USER_N_PER_TASK
) -> DataFrame:
    """Return the unrated neighbours of the businesses each user rated, by surrogate key.

    `score` is the candidate's mean, adjusted by how the user rated its `n_sources` sources.
    """
    users = model.matrix.users.select("user_no")
    candidate_dfs = generate_candidates(
        model, users, _get_business_means(model), max_user_n_per_task
    )
    all_candidates = union_all(df for df in candidate_dfs if df is not None)
    return _score_by_votes(all_candidates).select(*CELL, "score", "n_sources")


def _get_business_means(model: ItemModel) -> DataFrame:
    return model.matrix.businesses.select(
        "business_no", col("business_mean").alias("mean")
    )


def _score_by_votes(found: DataFrame) -> DataFrame:
    return found.withColumn("score", col("mean") + col("deviation"))


def _select_top_candidates(
    model: ItemModel,
    tables: Sequence[DataFrame],
    score: Callable[[DataFrame], DataFrame],
    sort_key: Column,
    n: int,
) -> DataFrame:
    """Return each user's top `n` scored candidates by `sort_key`, with their total `n_candidates`.

    `tables` holds the user and business tables for `generate_candidates`. Candidates are scored,
    counted and pruned in the task that generates them. Only a heavy user's top candidates from
    each home cluster need another shuffle.
    """
    sort_order = [sort_key.desc(), asc("business_no")]
    group_cols = [HOME_CLUSTER_COL, "user_no"]

    def select_top_per_cluster(found: DataFrame) -> DataFrame:
        cluster_count = count("*").over(Window.partitionBy(*group_cols))
        return top_per_key(
            score(found).withColumn("n_candidates", cluster_count),
            group_cols,
            sort_order,
            n,
        )

    light_candidates, heavy_candidates = generate_candidates(
        model, *tables, MAX_USER_N_PER_TASK
    )
    top_candidates = select_top_per_cluster(light_candidates).drop(HOME_CLUSTER_COL)
    if heavy_candidates is not None:
        count_once_per_cluster = when(col("rank_no") == 1, col("n_candidates"))
        total_count = F.sum(count_once_per_cluster).over(Window.partitionBy("user_no"))
        top_per_cluster = (
            select_top_per_cluster(heavy_candidates)
            .withColumn("n_candidates", total_count)
            .drop(HOME_CLUSTER_COL)
        )
        top_candidates = top_candidates.unionByName(
            top_per_key(top_per_cluster, ["user_no"], sort_order, n)
        )
    return top_candidates


def recommend_top_n(model: ItemModel, n: int = SUGGESTIONS) -> DataFrame:
    """Return each user's top `n` candidates by score to 9 decimals, breaking ties by id."""
    tables = model.matrix.users.select("user_no", "user_id"), _get_business_means(model)
    top_candidates = _select_top_candidates(
        model, tables, _score_by_votes, round_half_up("score", 9), n
    )
    top_candidates = top_candidates.select(
        "user_id", "rank_no", "business_no", "score", "n_sources"
    )
    with_ids = model.matrix.with_business_ids(top_candidates, business_id="business_no")
    return with_ids.select("user_id", "rank_no", "business_id", "score", "n_sources")


def rerank(model: ItemModel, predictor: Predictor, n: int = SUGGESTIONS) -> DataFrame:
    """Return each user's top `n` candidates by predictor score, dropping any it cannot score."""
    matrix = model.matrix
    features = predictor.features

    def build_feature_table(side: str) -> DataFrame:
        join_key = f"{side}_id"
        dimension = matrix.users if side == "user" else matrix.businesses
        table = dimension.select(f"{side}_no", join_key)
        for profile in features.profiles:
            if profile.key == join_key:
                feature_cols = (
                    name for name in features.names if name in profile.ranges
                )
                table = lookup(
                    table, profile.table.select(join_key, *feature_cols), join_key
                )
        return materialize_compact(table.drop("business_id"), "profile")

    def score(found: DataFrame) -> DataFrame:
        scored = predictor.model.transform(found.filter(all_not_null(features.names)))
        return with_columns_once(scored, score=col("prediction")).dropna(subset="score")

    tables = map_concurrently(matrix.users.sparkSession, build_feature_table, SIDES)
    top_candidates = _select_top_candidates(model, tables, score, col("score"), n)
    top_candidates = top_candidates.select(
        "user_id", "rank_no", "n_candidates", "business_no", "score"
    )
    with_ids = matrix.with_business_ids(top_candidates, business_id="business_no")
    return with_ids.select("user_id", "rank_no", "n_candidates", "business_id", "score")


def compute_hit_rates(
    recommendations: DataFrame,
    held_out: DataFrame,
    cutoffs: Sequence[int] = (1, 5, 10),
    relevance_threshold: float = 4.0,
) -> DataFrame:
    """Compute hit rate, precision and recall at each cutoff against the held-out ratings.

    Every user with a rating of at least `relevance_threshold` is evaluated, including users
    without recommendations.
    """
    relevant = held_out.filter(
        is_usable() & (col("stars") >= relevance_threshold)
    ).select(*PAIR)
    # Few recommendations are hits, so prefilter with a Bloom filter to avoid shuffling the rest.
    possible_hits = apply_bloom_filter(
        recommendations.select(*PAIR, "rank_no"), relevant
    )
    hit_cols = {cutoff: f"hits_{cutoff}" for cutoff in cutoffs}
    per_user = (
        lookup(relevant.distinct(), possible_hits, *PAIR)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_liked"),
            *(
                count_if(col("rank_no") <= cutoff).alias(name)
                for cutoff, name in hit_cols.items()
            ),
        )
    )
    metrics = (
        {
            "cutoff": lit(cutoff),
            "n_users": count("*"),
            "n_hits": coalesce(F.sum(name), lit(0)),
            "hit_rate": avg(signum(name)),
            "mean_precision": avg(name) / cutoff,
            "mean_recall": avg(col(name) / col("n_liked")),
        }
        for cutoff, name in hit_cols.items()
    )
    return aggregate_to_rows(per_user, metrics)
