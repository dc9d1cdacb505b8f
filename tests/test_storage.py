"""Tests for versioned outputs and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starcast.concurrency import run_concurrently
from starcast.errors import ConcurrentWriteError, NoPublishedVersionError, StarcastError
from starcast.storage.scratch import (
    CHECKPOINT_SETTING,
    leaves_only_its_result,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from starcast.storage.versions import VersionedFolder
from tests.support import SimulatedStop, stop


def test_failed_publish_keeps_previous_version_and_rerun_fully_replaces_it(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish_tables(a=spark.range(1), b=spark.range(1))
    with pytest.raises(SimulatedStop), folder.publish() as version:
        version.write(a=spark.range(2))
        stop()
    assert folder.current().read("a").count() == 1

    folder.publish_tables(a=spark.range(3))
    assert folder.numbers() == [1, 2]
    assert folder.current().read("a").count() == 3
    assert list(folder.current().schemas) == ["a"]


def test_current_raises_when_no_version_is_committed(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(SimulatedStop), folder.publish() as version:
        version.write(a=spark.range(2))
        stop()
    with pytest.raises(NoPublishedVersionError):
        folder.current()


def test_slower_concurrent_writer_fails(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.publish() as slower:
        slower.notes["writer"] = "slower"
        with folder.publish() as faster:
            faster.notes["writer"] = "faster"
    assert folder.current().notes == {"writer": "faster"}


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    for _ in range(2):
        VersionedFolder(spark, str(tmp_path)).publish_tables(a=spark.range(1))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    (file,) = materialize(spark.range(5, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_context_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "brief")
        )
        file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(StarcastError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_decorated_query_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    @leaves_only_its_result
    def double_ids(spark, n):
        intermediate_dfs.append(materialize(spark.range(n), "step"))
        return intermediate_dfs[0].selectExpr("2 * id AS twice")

    assert sorted(double_ids(spark, 2).collect()) == [(0,), (2,)]
    assert not Path(intermediate_dfs[0].inputFiles()[0].removeprefix("file:")).exists()
