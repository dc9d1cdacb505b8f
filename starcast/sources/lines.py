"""Helpers for preserving line order when reading and writing text files.

A path can be a single file or a folder of files, which are ordered by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators.numbering import number_rows, number_runs
from starcast.sources.tables import LINES_SCHEMA, is_table

SPLIT_KEYS = ("_file", "_split_start")

# Spark pads part file numbers to five digits, so names sort out of order beyond this limit.
MAX_ORDERED_FILES = 100_000


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a text file with its split keys: file path and split start offset."""
    columns = "value", "_metadata.file_path", "_metadata.file_block_start"
    return spark.read.text(path).select(*columns).toDF("line", *SPLIT_KEYS)


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the split keys with a 1-based row number in file order, without a shuffle.

    The rows may have been filtered and parsed since the scan, but not repartitioned.
    """
    return number_runs(df, SPLIT_KEYS, output_col)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `row_no`, `file_pos` and `line` from a text file or table, including empty lines."""
    if is_table(path):
        return number_rows(spark.read.schema(LINES_SCHEMA).parquet(path))
    numbered_df = number_in_file_order(scan_lines(spark, path), "row_no")
    return numbered_df.select("row_no", col("row_no").alias("file_pos"), "line")


def sort_for_writing(df: DataFrame, max_files: int = MAX_ORDERED_FILES) -> DataFrame:
    """Sort rows so that reading the output files in name order yields `file_pos` order."""
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= max_files:
        return df.repartitionByRange(max_files, "file_pos").sortWithinPartitions(
            "file_pos"
        )
    return df.orderBy("file_pos")
