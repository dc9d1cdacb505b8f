"""Tests for the shuffle cost of finding neighbours for user-business pairs."""

from starcast.collaborative.item_model import ItemModel
from starcast.session import settings
from tests.support import (
    create_ratings_df,
    run_with_stage_metrics,
    count_shuffle_read_rows,
)


def test_pair_neighbours_are_ranked_without_extra_shuffle(spark):
    ratings = [(f"u{u}", f"b{b}", float(u % 5)) for u in range(200) for b in range(20)]
    ratings_df = create_ratings_df(spark, ratings)
    model, predictions = ItemModel.fit(ratings_df), []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = run_with_stage_metrics(
            spark, lambda: predictions.extend(model.predict(ratings_df).collect())
        )
    assert [row["n_neighbours"] for row in predictions] == [19] * len(ratings)
    assert count_shuffle_read_rows(stages) < 1.6 * 20 * len(ratings)
