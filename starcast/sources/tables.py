"""Schemas and reader for the site's Parquet tables.

`file_pos` is unique within a table and records the line order of the source file. Nothing
depends on the physical row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "file_pos bigint, user_id string, business_id string, stars double"
LINES_SCHEMA = "file_pos bigint, line string"

TABLE_SCHEMAS = {
    "business_profiles": (
        "file_pos bigint, business_id string, name string, stars double, review_count bigint,"
        " hours map<string,string>"
    ),
    "user_profiles": (
        "file_pos bigint, user_id string, average_stars double, review_count bigint,"
        " useful bigint, funny bigint, cool bigint, yelping_since string"
    ),
    "reviews": (
        "review_id string, user_id string, business_id string, stars double,"
        " posted_at timestamp, text string"
    ),
    "photos": "photo_id string, business_id string, caption string",
    "tips": "user_id string, business_id string, posted_at timestamp, text string",
    "checkins": "file_pos bigint, business_id string, time map<string,string>",
    "train_ratings": RATINGS_SCHEMA,
    "val_ratings": RATINGS_SCHEMA,
    "matrix_train": LINES_SCHEMA,
    "matrix_labels": LINES_SCHEMA,
    "matrix_test": LINES_SCHEMA,
    "delivery_lines": "file_pos bigint, entity string, line string",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_table(path: str) -> bool:
    """Check whether a path refers to a Parquet table rather than raw text."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
