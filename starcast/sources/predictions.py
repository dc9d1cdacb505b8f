"""Prediction CSV files: a fixed header, then one unquoted line per scored pair, in input order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from starcast.concurrency import run_concurrently
from starcast.errors import StarcastError
from starcast.functions.metrics import rmse
from starcast.operators.frames import require_empty
from starcast.sources.lines import (
    MAX_ORDERED_FILES,
    number_in_file_order,
    sort_for_writing,
)
from starcast.sources.ratings import (
    PAIR,
    has_writable_ids,
    scan_ratings_csv,
    write_unquoted_csv,
)
from starcast.storage import files
from starcast.storage.versions import Version, VersionedFolder

# The header that downstream consumers expect. Data lines have no spaces after their commas.
HEADER = "user_id, business_id, prediction"


def _unwritable_reason() -> Column:
    """Return the reason a scored pair can't be written to CSV, or null if it can."""
    reason = when(col("prediction").isNull(), "no_prediction")
    return reason.when(~has_writable_ids(), "unwritable_id")


def publish_predictions(
    scored: DataFrame,
    output: str,
    strict: bool = False,
    single_file: bool = False,
    **tables: DataFrame,
) -> Version:
    """Publish scored pairs and any additional tables. The new version contains:

    * `predictions`: CSV files, each with a header, that preserve line order when sorted by name;
    * `scored`: every pair, as Parquet;
    * `set_aside`: pairs that can't be written to CSV, with the reason; `strict` raises on these;
    * `n_pairs`, `n_scored` and `rmse` (over scored pairs that have stars) as metrics in `notes`.

    `single_file` writes one CSV file from a single task, so use it only for small outputs.
    """
    spark = scored.sparkSession
    with VersionedFolder(spark, output).publish() as version:
        version.write(scored=scored, **tables)
        stored_df = version.read("scored")
        pairs_df = stored_df.select(
            "file_pos", *PAIR, "prediction", _unwritable_reason().alias("reason")
        )
        metrics_df = stored_df.agg(
            count("*").alias("n_pairs"),
            count("prediction").alias("n_scored"),
            rmse().alias("rmse"),
        )
        writable_df = pairs_df.filter(isnull("reason"))
        run_concurrently(
            spark,
            lambda: _write_csv(writable_df, version.path("predictions"), single_file),
            lambda: version.write_table("set_aside", pairs_df.dropna(subset="reason")),
            lambda: version.notes.update(metrics_df.first().asDict()),
        )
        if strict:
            require_empty(
                version.read("set_aside"), "some pairs can't be scored or written"
            )
    return version


def _write_csv(pairs_df: DataFrame, path: str, single_file: bool) -> None:
    sorted_df = sort_for_writing(pairs_df, 1 if single_file else MAX_ORDERED_FILES)
    write_unquoted_csv(
        sorted_df.select(*PAIR, "prediction").toDF(*HEADER.split(",")), path
    )


def export_predictions(version: Version, path: str) -> None:
    """Concatenate the published prediction part files into a single new CSV file at `path`.

    The part files are already sorted, so this only copies bytes. The write is atomic and never
    overwrites an existing file.
    """
    spark = version.spark
    folder = version.path("predictions")
    part_names = [
        name for name in files.list_names(spark, folder) if name.endswith(".csv")
    ]
    if not part_names:
        raise StarcastError(f"{folder} holds no plain CSV files")
    temp_folder = files.TemporaryFolder(spark, files.parent_path(spark, path))
    try:
        temp_path = f"{temp_folder.path}/predictions.csv"
        part_paths = [f"{folder}/{name}" for name in part_names]
        files.concatenate(spark, part_paths, temp_path, header_bytes=len(f"{HEADER}\n"))
        files.rename_no_overwrite(spark, temp_path, path)
    finally:
        temp_folder.remove()


def scan_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction rows from a file, a folder of files, or a job's published output."""
    if latest_version := VersionedFolder(spark, path).latest():
        path = latest_version.path("predictions")
    return scan_ratings_csv(spark, path).withColumnRenamed("stars", "prediction")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows from `scan_predictions` with a 1-based `row_no` in file order."""
    return number_in_file_order(scan_predictions(spark, path), "row_no")
