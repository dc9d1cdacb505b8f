"""Tests for sharing one training set across models."""

from unittest.mock import Mock

from starcast.models.training import TrainingSet
from starcast.plans.predictions import predict_ratings_extended


def test_training_set_is_built_once_for_both_extended_models(
    spark, odd_dir, monkeypatch
):
    build_spy = Mock(wraps=TrainingSet.build)
    monkeypatch.setattr(TrainingSet, "build", build_spy)
    scored_df = predict_ratings_extended(spark, odd_dir).dropna(subset="prediction")
    counts = dict(scored_df.groupBy("model").count().collect())
    assert counts["dense_network"] == counts["boosted_trees"]
    assert build_spy.call_count == 1
