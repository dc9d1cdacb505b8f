"""Hadoop FileSystem helpers for small files, such as commit records and network weights."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

from starcast.errors import ConcurrentWriteError

_COPY_BUFFER_BYTES = 1 << 20


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def parent_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of the parent folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_no_overwrite(spark, temp_path, path)


def concatenate(
    spark: SparkSession, part_paths: Sequence[str], path: str, header_bytes: int
) -> None:
    """Stream files of any size into one new file, keeping only the first file's header."""
    fs, hadoop_path = _locate(spark, path)
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with closing(fs.create(hadoop_path, False)) as target:
        for index, part_path in enumerate(part_paths):
            part_fs, part_hadoop_path = _locate(spark, part_path)
            with closing(part_fs.open(part_hadoop_path)) as source:
                source.skipNBytes(header_bytes if index else 0)
                copy_bytes(source, target, _COPY_BUFFER_BYTES, False)


def rename_no_overwrite(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename `source_path` to `path`, raising if the destination exists or the rename fails."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, source_path)[1], hadoop_path
    ):
        raise ConcurrentWriteError(f"{path} was written by someone else")


class TemporaryFolder:
    """A new, randomly named folder that is deleted on `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/starcast-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
