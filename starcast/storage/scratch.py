"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from starcast.errors import StarcastError
from starcast.session import settings
from starcast.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes rows down under a name and returns a scan of them, as `materialize` does.
Store = Callable[[DataFrame, str], DataFrame]

# A thread's local property, which the threads that it starts for Spark actions inherit.
_SCOPED_FOLDER_KEY = "starcast.scratch.folder"

_application_folders: dict[tuple[str, str], str] = {}
_local_default: str | None = None


def set_local_default(folder: str) -> None:
    """Name the folder for local sessions that lack the setting, instead of their warehouse."""
    global _local_default
    _local_default = folder


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        configured := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise StarcastError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_default or spark.conf.get("spark.sql.warehouse.dir")


def _application_folder(spark: SparkSession) -> str:
    shared = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, shared).path
    return _application_folders[key]


def scratch_folder(spark: SparkSession) -> str:
    """Where scratch paths are made at present: in a short-lived block's folder, if in one."""
    return spark.sparkContext.getLocalProperty(
        _SCOPED_FOLDER_KEY
    ) or _application_folder(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet. What is written there lasts until the application ends."""
    return f"{scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Let the scratch paths of a block last only as long as it, so a stream leaves no trail."""
    folder = TemporaryFolder(spark, _application_folder(spark))
    outer = spark.sparkContext.getLocalProperty(_SCOPED_FOLDER_KEY)
    spark.sparkContext.setLocalProperty(_SCOPED_FOLDER_KEY, folder.path)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCOPED_FOLDER_KEY, outer)
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark free the shuffle files of each action in a block as soon as that action ends.

    They would otherwise stay until a garbage collection, although a step that is stored with
    `materialize` never reads them again.
    """
    return settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Compute the rows once, into a Parquet table, and return a scan of that table.

    Unlike a cache, the table survives the loss of executors. Unlike a checkpoint, it is
    compressed, lets later scans skip columns, and has a true size, on which Spark bases its
    choice between a broadcast and a shuffle.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compact(rows: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, for tables of ids and numbers, which Snappy hardly shrinks."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like `materialize`, but remove the scratch tables that computing the rows has made."""
    path = scratch_path(spark, label)
    with short_lived_scratch(spark):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def leaves_only_its_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a query of many steps store its rows, and remove all its other scratch tables."""

    @wraps(query)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_result(
            spark, partial(query, spark, *args, **kwargs), query.__name__
        )

    return run
