"""Tests for joining neighbour lists to users when generating recommendations."""

from starcast.collaborative import suggestions
from starcast.plans import collaborative, collaborative_sql
from starcast.session import settings
from tests.support import (
    assert_same_rows,
    measure_shuffle_and_output_bytes,
    collect_rows,
    run_sql,
)
from tests.test_collaborative import write_ratings
from tests.test_votes import town_model


def test_users_in_same_town_share_neighbour_list_copies(spark):
    """One copy of a neighbour list (20 indices, similarities and means) is at least 320 bytes."""
    model = town_model(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        total_bytes = measure_shuffle_and_output_bytes(
            spark, lambda: suggestions.recommend_top_n(model).collect()
        )
    assert total_bytes / model.matrix.n_ratings < 160


def test_recommendations_match_reference_sql_with_skewed_users(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suggestions, "MAX_USER_N_PER_TASK", 10)
    data_dir = write_ratings(tmp_path, [45, 40, 25, 20, 12, *[8, 5, 3] * 10], 60)
    expected = run_sql(data_dir, collaborative_sql.ITEM_CF_TOP_N).fetchall()
    assert_same_rows(
        collect_rows(collaborative.item_cf_top_n(spark, data_dir)), expected
    )
