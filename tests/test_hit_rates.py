"""Tests for computing hit rates without shuffling suggestions that match no positive rating."""

import pytest

from starcast.collaborative.suggestions import compute_hit_rates
from starcast.session import settings
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_with_stage_metrics,
    count_shuffle_read_rows,
)

N_USERS = 5000

# Half of the users like one of their suggested businesses, with hits spread evenly across ranks.
EXPECTED = [(n, N_USERS, N_USERS * n // 20, n / 20, 1 / 20, n / 20) for n in (1, 5, 10)]


@pytest.fixture
def judge(spark):
    suggestions_df = spark.range(10 * N_USERS).selectExpr(
        "string(id div 10) AS user_id",
        "string(id % 10) AS business_id",
        "id % 10 + 1 AS rank_no",
    )
    liked_df = spark.range(N_USERS).selectExpr(
        "string(id) AS user_id", "string(id % 20) AS business_id", "5D AS stars"
    )
    return lambda: collect_rows(
        compute_hit_rates(
            suggestions_df, liked_df.union(liked_df.filter("business_id = '0'"))
        )
    )


def test_unmatched_suggestions_are_filtered_before_shuffle(spark, judge):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        stages = run_with_stage_metrics(
            spark, lambda: assert_same_rows(judge(), EXPECTED)
        )
    assert count_shuffle_read_rows(stages) < 5 * N_USERS


def test_saturated_bloom_filter_does_not_change_hit_rates(judge, monkeypatch):
    monkeypatch.setattr("starcast.operators.sieve.MAX_WORDS", 100)
    assert_same_rows(judge(), EXPECTED)
