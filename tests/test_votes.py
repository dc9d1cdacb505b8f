"""Tests for the cost of generating, scoring and pruning recommendation candidates."""

import random

import pytest

from starcast.collaborative import suggestions
from starcast.collaborative.item_model import ItemModel
from starcast.features.profiles import FeatureSet, FeatureProfile
from starcast.models.linear import LinearModel
from starcast.models.predictor import Predictor
from starcast.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    count_written_rows,
    create_ratings_df,
    collect_rows,
    run_with_stage_metrics,
)


def town_model(spark):
    """Fit a model on four towns of 60 businesses, where 3,000 users each rate six in one town."""
    rng = random.Random(5)
    pairs = [(u, u % 4 + 4 * b) for u in range(3000) for b in rng.sample(range(60), 6)]
    rows = [(f"u{u}", f"b{b}", float(rng.randint(1, 5))) for u, b in pairs]
    return ItemModel.fit(create_ratings_df(spark, rows))


@pytest.fixture(scope="module")
def model(spark):
    return town_model(spark)


@pytest.fixture(scope="module")
def predictor(model):
    features_df = model.matrix.businesses.selectExpr(
        "business_id", "business_mean AS f1"
    )
    profile = FeatureProfile(
        "business_id", materialize(features_df, "profile"), {"f1": None}
    )
    return Predictor(FeatureSet(("f1",), (profile,)), LinearModel(0.0, {"f1": 1.0}))


def test_candidates_are_scored_and_pruned_within_their_partition(
    spark, model, predictor
):
    recommendations = []
    stages = run_with_stage_metrics(
        spark,
        lambda: recommendations.extend(
            suggestions.rerank(model, predictor, 1).collect()
        ),
    )
    assert count_written_rows(stages) < sum(
        row["n_candidates"] for row in recommendations
    )


def test_splitting_skewed_users_across_tasks_preserves_rerank_results(
    model, predictor, monkeypatch
):
    expected = collect_rows(suggestions.rerank(model, predictor, 3))
    monkeypatch.setattr(suggestions, "MAX_USER_N_PER_TASK", 2)
    assert_same_rows(collect_rows(suggestions.rerank(model, predictor, 3)), expected)
