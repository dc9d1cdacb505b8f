"""Rating files: unquoted CSV with `user_id`, `business_id` and optional `stars` fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.nulls import all_not_null
from starcast.functions.numbers import finite_or_null, parse_decimal
from starcast.functions.text import field_at, split_leading_fields
from starcast.operators.frames import ensure_min_partitions
from starcast.sources.lines import SPLIT_KEYS, number_in_file_order, scan_lines
from starcast.sources.tables import RATINGS_SCHEMA, is_table
from starcast.storage.versions import VersionedFolder

PAIR = ("user_id", "business_id")

# The CSV writer requires quote, escape and comment characters. Use line terminators, which never
# occur in a writable ID, so that every ID is written unchanged.
_UNQUOTED_CSV_OPTIONS = {
    "quote": "\r",
    "escape": "\r",
    "comment": "\n",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_header(first_field: Column) -> Column:
    """Check whether a line is a header. Headers can appear anywhere in concatenated files."""
    return first_field.eqNullSafe("user_id")


def rating_fields(line: Column) -> tuple[Column, Column, Column]:
    """Split a line into user, business and stars strings. Missing or empty fields are null."""
    fields = split_leading_fields(line, 3)
    return field_at(fields, 0), field_at(fields, 1), field_at(fields, 2)


def clean_ratings(df: DataFrame) -> DataFrame:
    """Drop header rows from a table or stream, and replace non-finite stars with null."""
    return df.filter(~is_header(col("user_id"))).withColumn(
        "stars", finite_or_null("stars")
    )


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed rows and their split keys from a rating file or published ratings output."""
    if latest_version := VersionedFolder(spark, path).latest():
        path = latest_version.path("ratings")
    user_id, business_id, stars = rating_fields(col("line"))
    typed_df = scan_lines(spark, path).select(
        user_id.alias("user_id"),
        business_id.alias("business_id"),
        parse_decimal(stars).alias("stars"),
        *SPLIT_KEYS,
    )
    return typed_df.filter(~is_header(col("user_id")))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings or pairs from CSV or a table. Drop headers but keep duplicates and null IDs."""
    if is_table(path):
        return ensure_min_partitions(
            clean_ratings(spark.read.schema(RATINGS_SCHEMA).parquet(path))
        )
    return number_in_file_order(scan_ratings_csv(spark, path), "file_pos")


def read_unordered_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_ratings`, but a plain scan without `file_pos`, for jobs that ignore row order."""
    ratings_df = (
        read_ratings(spark, path) if is_table(path) else scan_ratings_csv(spark, path)
    )
    return ratings_df.select(*PAIR, "stars")


def has_writable_ids() -> Column:
    """Check whether both IDs can be written as unquoted CSV fields."""
    user_id_writable, business_id_writable = (
        col(key).rlike(r"\A[^,\r\n]++\z") for key in PAIR
    )
    return (user_id_writable & business_id_writable).eqNullSafe(True)


def write_unquoted_csv(df: DataFrame, path: str) -> None:
    """Write unquoted CSV files, each with a header. Rows must satisfy `has_writable_ids`."""
    df.write.options(header=True, **_UNQUOTED_CSV_OPTIONS).csv(path)


def is_usable() -> Column:
    """Check whether both IDs and `stars` are non-null in a cleaned row."""
    return all_not_null([*PAIR, "stars"])
