"""Tests for the shuffle and output cost of recommendations on data with many towns."""

from starcast.collaborative import suggestions
from starcast.collaborative.item_model import ItemModel
from starcast.plans.collaborative_sql import ITEM_CF_TOP_N
from starcast.sources.site import Site
from tests.support import (
    assert_same_rows,
    measure_shuffle_and_output_bytes,
    collect_rows,
    run_sql,
)
from tests.towns import large_job_conf, write_towns


def test_recommendation_io_is_bounded_when_ids_cannot_be_broadcast(spark, tmp_path):
    data_dir, actual = write_towns(tmp_path), []
    model = ItemModel.fit(Site(spark, data_dir).ratings("train"))
    with large_job_conf(spark):
        total_bytes = measure_shuffle_and_output_bytes(
            spark,
            lambda: actual.extend(collect_rows(suggestions.recommend_top_n(model))),
        )
    assert_same_rows(actual, run_sql(data_dir, ITEM_CF_TOP_N).fetchall())
    assert total_bytes / model.matrix.n_ratings < 250
