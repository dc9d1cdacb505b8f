"""Versioned outputs with atomic commits.

A job writes everything into a new folder, then publishes it with a small commit record::

    output/_commits/00000002.json
    output/00000002-5f3a9c1e/predictions/part-00000-....csv
    output/00000002-5f3a9c1e/quarantine/part-00000-....parquet

Readers use the latest commit, so the previous version stays current if a job fails partway.
Nothing is overwritten or deleted; the folder's owner is responsible for expiring old versions.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starcast.concurrency import map_concurrently
from starcast.errors import NoPublishedVersionError
from starcast.storage import files


@dataclass(frozen=True)
class Version:
    """One output version: a folder of tables and files, committed with the metadata in `notes`."""

    spark: SparkSession
    number: int
    folder: str
    schemas: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write a Parquet table and record its schema."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        self.schemas[name] = df.schema.toDDL()

    def write(self, **tables: DataFrame) -> None:
        """Write several Parquet tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a Parquet table and read it back."""
        self.write_table(name, df)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table with its recorded schema."""
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))


class VersionedFolder:
    """The published versions of one output. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _record_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/_commits")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def has(self, number: int) -> bool:
        """Check whether the given version has been published."""
        return files.exists(self.spark, self._record_path(number))

    def version(self, number: int) -> Version:
        """Load a published version from its commit record."""
        commit = json.loads(files.read_bytes(self.spark, self._record_path(number)))
        folder = f"{self.root}/{commit['folder']}"
        return Version(self.spark, number, folder, commit["schemas"], commit["notes"])

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there isn't one."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def current(self) -> Version:
        """Return the latest published version, or raise `NoPublishedVersionError`."""
        if version := self.latest():
            return version
        raise NoPublishedVersionError(f"{self.root} holds no finished version")

    def read_all(self, name: str, since: int = 0) -> DataFrame:
        """Read a table across all published versions from `since` onward in a single scan.

        Version folders are found by listing the root. A version's commit record is used to resolve
        its path only when a failed attempt has left multiple folders with the same number.
        """
        latest_version = self.current()
        paths_by_version = defaultdict(list)
        for folder in files.list_names(self.spark, self.root):
            number = folder.partition("-")[0]
            if number.isdigit() and since <= int(number) <= latest_version.number:
                paths_by_version[int(number)].append(f"{self.root}/{folder}/{name}")
        paths = (
            candidates[0] if len(candidates) == 1 else self.version(number).path(name)
            for number, candidates in paths_by_version.items()
        )
        return self.spark.read.schema(latest_version.schemas[name]).parquet(*paths)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            number = max(self.numbers(), default=0) + 1
        folder_name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, number, f"{self.root}/{folder_name}")
        yield version
        commit = {
            "folder": folder_name,
            "schemas": version.schemas,
            "notes": version.notes,
        }
        files.write_new(
            self.spark, self._record_path(number), json.dumps(commit).encode()
        )

    def publish_tables(self, **tables: DataFrame) -> Version:
        """Publish a new version containing only the given tables."""
        with self.publish() as version:
            version.write(**tables)
        return version
