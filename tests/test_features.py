"""Tests for feature computation on a dataset small enough to verify by hand."""

import pytest

from starcast.errors import BadInputError
from starcast.features import users
from starcast.features.profiles import FULL_FEATURES, FeatureSet, full_features
from starcast.plans import features, features_sql
from starcast.sources.site import Site
from starcast.storage.versions import VersionedFolder
from tests.support import (
    add_file_positions,
    create_ratings_df,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Build a site where b3 and b4 are unrated, b9 has no profile, and u3 has tips but no reviews."""
    stale_profile = ("b1", 0.5, 999)
    business_rows = [
        stale_profile,
        ("b1", 4.0, 30),
        ("b2", 2.0, 10),
        ("b3", 5.0, 50),
        ("b4", 1.0, 20),
    ]
    reviews = [("u1", 5.0), ("u1", 4.0), ("u2", 1.0)]
    user_rows = [
        ("u1", 4.0, 11, 1, 2, 2, "2010-05-01"),
        ("u2", 1.0, 1, 0, 0, 0, "2016-01-31"),
        ("u3", 5.0, 21, 10, 5, 5, "2008-12-09"),
    ]
    tips = {"u1": "b1 b2", "u2": "b1", "u3": "b1 b1 b2 b4 b4"}
    checkins = [
        ("b1", [("a", "5"), ("b", "1")]),
        ("b3", [(slot, "1") for slot in "abcd"]),
    ]
    tables = {
        "business_profiles": add_file_positions(
            (key, None, *values, None) for key, *values in business_rows
        ),
        "user_profiles": add_file_positions(user_rows),
        "reviews": [
            ("r", author, "b1", stars, None, None) for author, stars in reviews
        ],
        "photos": [("p", key, None) for key in ["b1"] * 2 + ["b3"] * 4 + ["b9"] * 9],
        "tips": [
            (u, b, None, None)
            for u, business_ids in tips.items()
            for b in business_ids.split()
        ],
        "checkins": add_file_positions(checkins),
    }
    return Site(spark, write_tables(tmp_path_factory.mktemp("by-hand"), tables))


@pytest.fixture(scope="module")
def feature_set(site):
    return full_features(site)


def test_each_feature_is_scaled_over_its_own_population(spark, feature_set):
    pairs_df = create_ratings_df(spark, [("u1", "b1", 5.0), ("u2", "b2", 1.0)])
    features_df = feature_set.attach(pairs_df, strict=True)
    assert collect_rows(features_df.orderBy("file_pos").select(*FULL_FEATURES)) == [
        (0.75, 0.75, 0.5, 0.5, 0.25, 0.5, 0.25, 1, 1, 0.5),
        (0, 0.25, 0, 0, 0, 0, 1, 0.5, 0, 0),
    ]


@pytest.mark.parametrize(
    "pair", [("u3", "b1"), ("u1", "b9"), ("U1", "b1"), (None, "b1")]
)
def test_strict_mode_raises_on_missing_features(spark, feature_set, pair):
    with pytest.raises(BadInputError):
        feature_set.attach(create_ratings_df(spark, [(*pair, 3.0)]), strict=True)


def test_missing_features_are_imputed_with_mean_over_profiles(spark, feature_set):
    imputed = feature_set.attach_mean_filled(
        create_ratings_df(spark, [("u3", "b9", None)])
    ).first()
    assert (imputed["f0"], imputed["f1"], imputed["f8"], imputed["n_filled"]) == (
        1,
        0.5,
        0.5,
        6,
    )


def test_variance_is_computed_around_profile_average(site):
    profiles_df = users.attributes(site.table("user_profiles"))
    variance_df = users.compute_rating_variance(site.table("reviews"), profiles_df)
    assert sorted(collect_rows(variance_df)) == [("u1", 2, 1.0), ("u2", 1, None)]


def test_feature_set_round_trip_preserves_order_and_ranges(
    spark, feature_set, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.publish() as version:
        feature_set.save(version)
    loaded = FeatureSet.load(folder.current())
    assert loaded.names == FULL_FEATURES
    assert [p.ranges for p in loaded.profiles] == [
        p.ranges for p in feature_set.profiles
    ]


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    feature_rows = run_sql(data_dir, features_sql.FEATURES_FULL).df()
    train_rows = feature_rows.query("complete and dataset == 'train'")
    estimates = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 50
    for feature, pct, n, value in estimates:
        assert n == len(train_rows) and (train_rows[feature] == value).any()
        assert (train_rows[feature] < value).sum() <= (pct / 100 + 0.001) * n + 1
        assert (train_rows[feature] <= value).sum() >= (pct / 100 - 0.001) * n - 1
