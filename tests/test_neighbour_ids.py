"""Tests for attaching business IDs to neighbour lists."""

from starcast.collaborative import neighbours
from starcast.collaborative.item_model import ItemModel
from starcast.plans.collaborative_sql import ITEM_NEIGHBOURS
from starcast.sources.site import Site
from starcast.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    measure_shuffle_and_output_bytes,
    collect_rows,
    run_sql,
)
from tests.towns import large_job_conf, make_long_id, write_towns


def test_ids_are_not_shuffled_and_written_per_neighbour_list(spark, tmp_path):
    data_dir, actual = write_towns(tmp_path), []
    model = ItemModel.fit(Site(spark, data_dir).ratings("train"))
    neighbours_df = materialize(neighbours.nearest(model.similarities), "lists")
    with large_job_conf(spark):
        with_ids_df = neighbours.with_neighbour_ids(neighbours_df, model.matrix)
        total_bytes = measure_shuffle_and_output_bytes(
            spark,
            lambda: actual.extend(collect_rows(materialize(with_ids_df, "named"))),
        )
    assert_same_rows(actual, run_sql(data_dir, ITEM_NEIGHBOURS).fetchall())
    assert total_bytes / len(actual) < len(make_long_id())
