"""Tests for collaborative filtering on examples small enough to verify by hand."""

import math

import pytest

from starcast.collaborative import similarity, suggestions
from starcast.collaborative.biases import AlternatingBiases
from starcast.collaborative.item_model import ItemModel
from starcast.collaborative.ratings import RatingMatrix
from starcast.jobs.evaluation import compute_error_bands
from tests.support import assert_same_rows, create_ratings_df, collect_rows


def make_dense_ratings(**stars_by_business):
    """Return rating rows for three users (p0 to p2) who each rated every given business."""
    return [
        (f"p{user}", business, float(value))
        for business, stars in stars_by_business.items()
        for user, value in enumerate(stars)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Centred over users p0 to p2, a is (-1, 0, 1), b (-1, 1, 0), c (1, 0, -1) and d (-1, -1, 2).

    Including user `u`, the means are 2 for a, 2.5 for b, 4 for c, 2 for d and 3 for `flat`.
    """
    rows = make_dense_ratings(
        a=(1, 2, 3), b=(1, 3, 2), c=(5, 4, 3), d=(1, 1, 4), flat=(3, 3, 3)
    )
    rows += [("u", "b", 3.0), ("u", "b", 5.0), ("u", "d", 2.0)]
    return ItemModel.fit(create_ratings_df(spark, rows))


SIMILARITY_A_D = round(math.sqrt(3) / 2, 9)
PREDICTION_U_A = 2 + (0.5 * (4 - 2.5) + SIMILARITY_A_D * (2 - 2)) / (
    0.5 + SIMILARITY_A_D
)


def test_similarities(model):
    expected = {
        "ab": 0.5,
        "ac": -1.0,
        "ad": SIMILARITY_A_D,
        "bc": -0.5,
        "bd": 0.0,
        "cd": -SIMILARITY_A_D,
    }
    actual = collect_rows(
        similarity.with_business_ids(model.similarities, model.matrix)
    )
    n_common = dict.fromkeys(expected, 3) | {"bd": 4}
    assert_same_rows(
        actual, [(*pair, n_common[pair], value) for pair, value in expected.items()]
    )


def test_predictions_with_each_fallback_and_their_error_bands(spark, model):
    expected = [
        ("u", "a", 3.0, PREDICTION_U_A, 2, "neighbours"),
        ("u", "c", 3.0, 4.0, 0, "business_mean"),
        ("nobody", "b", 3.0, 2.5, 0, "business_mean"),
        ("u", "nowhere", 1.0, 3.0, 0, "user_mean"),
        (None, None, None, 45 / 17, 0, "global_mean"),
    ]
    scored_df = model.predict(create_ratings_df(spark, [row[:3] for row in expected]))
    assert_same_rows(collect_rows(scored_df.drop("file_pos")), expected)
    assert [row["n"] for row in sorted(compute_error_bands(scored_df).collect())][
        :3
    ] == [2, 1, 1]


def test_top_n_recommendations(model):
    """Users p0 to p2 have rated every business, and c is not a neighbour of any business."""
    assert_same_rows(
        collect_rows(suggestions.recommend_top_n(model)),
        [("u", 1, "a", PREDICTION_U_A, 2)],
    )


def test_hit_rates(spark, model):
    """Two users have relevant businesses. The only hit is one of the two for `u`, at rank 1."""
    held_out = [
        ("u", "a", 4.0),
        ("u", "a", 5.0),
        ("u", "c", 5.0),
        ("v", "a", 5.0),
        ("w", "a", 3.0),
    ]
    recommendations = suggestions.recommend_top_n(model)
    hit_rates = suggestions.compute_hit_rates(
        recommendations, create_ratings_df(spark, held_out), cutoffs=[1, 5]
    )
    assert_same_rows(
        collect_rows(hit_rates), [(1, 2, 1, 0.5, 0.5, 0.25), (5, 2, 1, 0.5, 0.1, 0.25)]
    )


def test_tie_at_neighbour_limit_is_broken_by_smaller_id(spark):
    """All similarities are 1. The top 20 neighbours have mean 2.5; `u` rated each 1.5 higher."""
    tied_ids = [f"n{i:02d}" for i in range(21)]
    rows = make_dense_ratings(**dict.fromkeys([*tied_ids, "target"], (1, 2, 3)))
    rows += [
        ("u", business, 1.0 if business == "n20" else 4.0) for business in tied_ids
    ]
    pairs = create_ratings_df(spark, [("u", "target", None)])
    scored_df = ItemModel.fit(create_ratings_df(spark, rows)).predict(pairs)
    assert scored_df.first()[-3:] == (3.5, 20, "neighbours")


def test_biases_after_one_iteration(spark):
    """The global mean is 3. Biases: a = 2 / 3, b = -1, u = (4/3 - 1) / 3 and v = (-2/3) / 2."""
    ratings_df = create_ratings_df(
        spark, [("u", "a", 5.0), ("u", "b", 1.0), ("v", "a", 3.0)]
    )
    model = AlternatingBiases(sweeps=1, damping=1).fit(
        RatingMatrix.from_rows(ratings_df)
    )
    expected = [
        ("u", "a", 3 + 1 / 9 + 2 / 3),
        ("v", "b", 3 - 1 / 3 - 1),
        ("w", None, 3.0),
    ]
    scored_df = model.predict(create_ratings_df(spark, expected))
    assert_same_rows(collect_rows(scored_df.drop("file_pos", "stars")), expected)
