"""Tests for physical plans when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from starcast.collaborative import suggestions
from starcast.features.profiles import full_features
from starcast.operators.keyed import lookup, top_per_key
from starcast.operators.salting import fits_broadcast, salted_lookup
from starcast.plans import (
    collaborative,
    collaborative_sql,
    features,
    features_sql,
    matrices,
    profiles,
)
from starcast.session import settings
from starcast.sources.delivery import validate_lines
from starcast.sources.matrix import parse_matrix
from starcast.sources.ratings import read_ratings, read_unordered_ratings
from starcast.sources.site import Site
from starcast.sources.tables import read_table
from starcast.storage.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, collect_rows, run_sql


@pytest.fixture(autouse=True)
def as_if_large(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def max_task_row_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_feature_join_spreads_hot_key_across_partitions(spark, small_dir, hot_id):
    ids = when(col("id") % 3 == 0, hot_id).otherwise(col("id").cast("string"))
    pairs_df = spark.range(1_500_000).select(
        "id", ids.alias("user_id"), ids.alias("business_id")
    )
    feature_set = full_features(Site(spark, small_dir))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert max_task_row_share(feature_set.attach(pairs_df)) < 0.15


def test_salted_lookup_matches_unsalted_lookup(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    fact_df = spark.range(6000).select(
        "id", key.cast("int").alias("a"), (col("id") % 2).alias("b")
    )
    dim_df = spark.range(600).selectExpr("id div 2 AS a", "id % 2 AS b", "-id AS value")
    salted_df = salted_lookup(fact_df, dim_df, "a", "b", rows_per_salt=100)
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(lookup(fact_df, dim_df, "a", "b"))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.features_full, features_sql.FEATURES_FULL),
        (
            collaborative.predict_ratings_item_cf,
            collaborative_sql.PREDICT_RATINGS_ITEM_CF,
        ),
        (collaborative.item_cf_top_n, collaborative_sql.ITEM_CF_TOP_N),
    ],
    ids=["features", "predictions", "suggestions"],
)
def test_queries_match_reference_sql_when_nearly_all_keys_are_salted(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setitem(salted_lookup.__kwdefaults__, "rows_per_salt", 2)
    assert_same_rows(
        collect_rows(query(spark, odd_dir)), run_sql(odd_dir, sql).fetchall()
    )


def test_raw_ratings_are_numbered_without_shuffle_and_only_for_ordered_reads(
    spark, tmp_path
):
    path = tmp_path / "ratings.csv"
    path.write_text("u,b,4\n" * 1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "hashpartitioning" not in get_executed_plan(
            read_ratings(spark, str(path))
        )
    unordered_plan = get_executed_plan(read_unordered_ratings(spark, str(path)))
    assert "FileScan text" in unordered_plan and "Exchange" not in unordered_plan


def test_fits_broadcast_respects_threshold(spark):
    df = materialize(spark.range(50_000).select(xxhash64("id").alias("key")), "keys")
    for threshold, expected in {"100k": False, "1m": True}.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(df) == expected


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 3)
    plan = get_executed_plan(top_per_key(df, ["key"], [desc("id")], 50))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.features_extended,
        profiles.business_id_index,
        matrices.align_matrix_labels,
        collaborative.approx_item_neighbours,
        collaborative.item_cf_top_n,
    ],
)
def test_large_results_stay_distributed_and_in_the_jvm(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_activity_count_reads_only_id_column_and_shuffles_once(spark, small_dir):
    plan = get_executed_plan(profiles.tips_per_user(spark, small_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<user_id:string>"}
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_lines_are_parsed_once_even_when_filtered(spark, small_dir):
    validated_df = validate_lines(
        read_table(spark, small_dir, "delivery_lines"), ["user"]
    )
    plan = get_executed_plan(validated_df.filter("outcome = 'accepted'"))
    assert plan.count("parseJson") == 1 and "EqualTo(entity,user)" in plan
    matrix_df = parse_matrix(read_table(spark, small_dir, "matrix_train"))
    assert get_executed_plan(matrix_df.filter("valid")).count("split(") == 1
