"""Tests for building training sets without ID columns."""

from starcast.features.profiles import full_features
from starcast.models.training import TrainingSet
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from tests.support import assert_same_rows, collect_rows


def test_examples_and_quarantine_are_the_same_without_ids(spark, odd_dir):
    site = Site(spark, odd_dir)
    features = full_features(site)
    ratings = site.ratings("train")
    with_ids, without_ids = (
        TrainingSet.build(features, ratings, with_ids=keep_ids)
        for keep_ids in (True, False)
    )
    assert not set(PAIR) & set(without_ids.rows.columns)
    assert_same_rows(
        collect_rows(without_ids.examples), collect_rows(with_ids.examples.drop(*PAIR))
    )
    assert_same_rows(
        collect_rows(without_ids.quarantine),
        collect_rows(with_ids.quarantine.drop(*PAIR)),
    )
