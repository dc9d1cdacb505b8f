"""Tests for assigning integer indices to the users and businesses of a rating matrix."""

from starcast.collaborative.ratings import RatingMatrix
from tests.support import (
    count_written_rows,
    create_ratings_df,
    collect_rows,
    run_with_stage_metrics,
)


def test_ratings_are_shuffled_twice_and_written_once_with_dense_indices(spark):
    ratings = [(f"u{u}", f"b{b:02}", 4.0) for u in range(200) for b in range(20)]
    ratings_df = create_ratings_df(spark, ratings)
    matrices = []
    stages = run_with_stage_metrics(
        spark, lambda: matrices.append(RatingMatrix.from_rows(ratings_df))
    )
    assert count_written_rows(stages) < 3.2 * len(ratings)
    index_df = matrices[0].businesses.select("business_id", "business_no")
    assert sorted(collect_rows(index_df)) == [(f"b{b:02}", b) for b in range(20)]
