"""Read site data from an input folder of Parquet tables, raw files or a mix of both."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.frames import union_with_label
from starcast.sources.entities import ENTITY_FILES, EntityFile, read_entities
from starcast.sources.ratings import read_ratings, read_unordered_ratings
from starcast.sources.tables import read_table, table_path
from starcast.storage import files

# Session config keys that override the default rating paths in the input folder.
RATINGS_SETTINGS = {"train": "starcast.ratings.train", "val": "starcast.ratings.val"}


class Site:
    """The profile, activity and rating tables of a review site.

    Each table is read from `NAME.parquet` if it exists, falling back to the raw file, which is
    parsed on first use. Pass `entity_files` for an export with different file names or schemas.
    With `strict`, reading raises if any raw line is unreadable or incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity_files: Mapping[str, EntityFile] = ENTITY_FILES,
        strict: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._entity_files = entity_files
        self._strict = strict
        self._parsed: dict[str, DataFrame] = {}
        self._unreadable: dict[str, DataFrame] = {}

    def _has_table(self, name: str) -> bool:
        return files.exists(self.spark, table_path(self.folder, name))

    def table(self, name: str) -> DataFrame:
        """Read one of the six profile and activity tables."""
        if self._has_table(name):
            return read_table(self.spark, self.folder, name)
        if name not in self._parsed:
            entity_file = self._entity_files[name]
            path = f"{self.folder}/{entity_file.file_name}"
            parsed_df, unreadable_df = read_entities(
                self.spark, path, entity_file, self._strict
            )
            self._parsed[name], self._unreadable[entity_file.file_name] = (
                parsed_df,
                unreadable_df,
            )
        return self._parsed[name]

    def unreadable_lines(self) -> DataFrame | None:
        """Return the unreadable lines so far, tagged by `file`, or None if no raw file was read."""
        return union_with_label("file", self._unreadable) if self._unreadable else None

    def ratings_path(self, dataset: str) -> str:
        """Resolve the path to the `train` or `val` ratings."""
        if configured_path := self.spark.conf.get(RATINGS_SETTINGS[dataset], None):
            return configured_path
        name = f"{dataset}_ratings"
        if self._has_table(name):
            return table_path(self.folder, name)
        return f"{self.folder}/{name}.csv"

    def ratings(self, dataset: str) -> DataFrame:
        """Read the `train` or `val` ratings, excluding header lines."""
        return read_ratings(self.spark, self.ratings_path(dataset))

    def unordered_ratings(self, dataset: str) -> DataFrame:
        """Read ratings without `file_pos`, avoiding the cost of numbering a raw file's lines."""
        return read_unordered_ratings(self.spark, self.ratings_path(dataset))

    def all_ratings(self) -> DataFrame:
        """Union the `train` and `val` ratings, with a `dataset` column identifying the source."""
        return union_with_label(
            "dataset", {dataset: self.ratings(dataset) for dataset in ("train", "val")}
        )
