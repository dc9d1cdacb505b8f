"""Tests for aggregating a pair's co-ratings in the task that handles one of its businesses."""

import random

from starcast.collaborative import similarity
from starcast.collaborative.ratings import RatingMatrix
from starcast.collaborative.similarity import PearsonSimilarity
from starcast.plans.collaborative_sql import ITEM_SIMILARITY
from starcast.sources.site import Site
from tests.support import (
    assert_same_rows,
    create_ratings_df,
    run_with_stage_metrics,
    run_sql,
    count_shuffle_read_rows,
)
from tests.test_collaborative import named, write_ratings


def sparse_matrix(spark):
    """Build a matrix with 40 ratings per user in which few business pairs share three users."""
    rng = random.Random(1)
    pairs = [(u, b) for u in range(200) for b in rng.sample(range(1500), 40)]
    rows = [(f"u{u}", f"b{b}", float(rng.randint(1, 5))) for u, b in pairs]
    return RatingMatrix.from_rows(create_ratings_df(spark, rows))


def test_business_pairs_with_too_few_common_users_are_not_shuffled(spark):
    matrix = sparse_matrix(spark)
    stages = run_with_stage_metrics(
        spark, lambda: PearsonSimilarity().compute(matrix).count()
    )
    assert count_shuffle_read_rows(stages) < 3 * matrix.n_ratings


def test_splitting_popular_business_across_tasks_preserves_similarities(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "RATERS_PER_TASK", 12)
    data_dir = write_ratings(tmp_path, [8] * 50, 30)
    matrix = RatingMatrix.from_rows(Site(spark, data_dir).ratings("train"))
    actual = named(PearsonSimilarity().compute(matrix), matrix)
    assert_same_rows(actual, run_sql(data_dir, ITEM_SIMILARITY).fetchall())
