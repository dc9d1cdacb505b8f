"""Tests for the shuffle cost of scanning user ratings to explain user-business pairs."""

import random

import pytest

from starcast.collaborative.item_model import ItemModel
from starcast.operators import intersection
from starcast.session import settings
from tests.support import (
    assert_same_rows,
    count_written_rows,
    create_ratings_df,
    collect_rows,
    run_with_stage_metrics,
)


def make_correlated_ratings(spark):
    """Generate ratings by 200 users of the same 20 businesses, with all similarities positive."""
    rng = random.Random(2)
    pairs = [(u, b) for u in range(200) for b in range(20)]
    return create_ratings_df(
        spark, [(f"u{u}", f"b{b}", u % 4 + rng.random()) for u, b in pairs]
    )


@pytest.fixture(scope="module")
def model(spark):
    return ItemModel.fit(make_correlated_ratings(spark))


def test_explanation_rows_are_shuffled_only_once(spark, model):
    pairs = make_correlated_ratings(spark)
    explanations = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = run_with_stage_metrics(
            spark, lambda: explanations.extend(model.explain(pairs).collect())
        )
    assert len(explanations) == 19 * 4000 and count_written_rows(stages) < 1.6 * len(
        explanations
    )


def test_explain_preserves_duplicate_pairs_when_lists_are_chunked(
    spark, model, monkeypatch
):
    pairs = create_ratings_df(spark, [("u1", "b2", 3.0), ("u7", "b0", None)])
    baseline_rows = collect_rows(model.explain(pairs))
    monkeypatch.setattr(intersection, "STEPS_PER_ROW", 3)
    assert len(baseline_rows) == 2 * 19
    assert_same_rows(collect_rows(model.explain(pairs.union(pairs))), baseline_rows * 2)
