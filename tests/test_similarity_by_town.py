"""Tests for shuffling a user's ratings only once to each task that needs them."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.collaborative import similarity
from starcast.collaborative.ratings import RatingMatrix
from starcast.collaborative.similarity import ASIDE, PearsonSimilarity
from starcast.plans.collaborative_sql import ITEM_SIMILARITY
from starcast.sources.site import Site
from tests.support import assert_same_rows, measure_shuffle_and_output_bytes, run_sql
from tests.test_collaborative import named
from tests.towns import make_long_id, write_towns


def test_businesses_in_same_town_share_one_copy_of_user_ratings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "TERMS_PER_TASK", 50_000)
    data_dir = write_towns(tmp_path, n_users=1000, draws=120, size=200)
    matrix = RatingMatrix.from_rows(Site(spark, data_dir).ratings("train"))
    total_bytes = measure_shuffle_and_output_bytes(
        spark, lambda: PearsonSimilarity().compute(matrix).count()
    )
    assert total_bytes / matrix.n_ratings < 100


def test_aggregating_by_business_cluster_preserves_similarities(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "TERMS_PER_TASK", 1000)
    monkeypatch.setattr(similarity, "RATERS_PER_TASK", 8)
    data_dir = write_towns(tmp_path, n_users=600)
    pearson = PearsonSimilarity(block_size=13)
    ratings_df = Site(spark, data_dir).ratings("train")
    is_held_out = F.hash("user_id", "business_id") % 4 == 0
    matrix = RatingMatrix.from_rows(ratings_df, **{ASIDE: is_held_out})
    train_df = ratings_df.filter(~is_held_out)
    expected = run_sql(data_dir, ITEM_SIMILARITY).fetchall()

    target_ids = {"airport", make_long_id(3, 0), make_long_id(7, 9)}
    actual_df = pearson.compute(
        matrix, matrix.businesses.filter(col("business_id").isin(target_ids))
    )
    assert_same_rows(
        named(actual_df, matrix), [row for row in expected if target_ids & set(row[:2])]
    )

    full_similarities, train_similarities = pearson.compute_with_and_without(matrix)
    assert_same_rows(named(full_similarities, matrix), expected)
    monkeypatch.undo()
    train_matrix = RatingMatrix.from_rows(train_df)
    assert_same_rows(
        named(train_similarities, matrix),
        named(PearsonSimilarity().compute(train_matrix), train_matrix),
    )
