"""Tests for saving an item-based model for streaming and pruning it for a batch that uses most of it."""

from starcast.collaborative.item_model import ItemModel
from starcast.session import settings
from starcast.storage.scratch import materialize
from starcast.storage.versions import VersionedFolder
from tests.support import run_with_stage_metrics, count_shuffle_read_rows
from tests.test_walks import make_correlated_ratings


def test_saving_and_pruning_for_large_batch_avoid_full_shuffle(spark, tmp_path):
    batch_df = materialize(make_correlated_ratings(spark), "batch")
    model = ItemModel.fit(batch_df)
    with VersionedFolder(spark, str(tmp_path)).publish() as version:
        save_stages = run_with_stage_metrics(spark, lambda: model.save_sorted(version))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prune_stages = run_with_stage_metrics(spark, lambda: model.part_for(batch_df))
    assert (
        max(count_shuffle_read_rows(save_stages), count_shuffle_read_rows(prune_stages))
        < model.matrix.n_ratings / 2
    )
