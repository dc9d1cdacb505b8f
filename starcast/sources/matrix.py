"""Feature matrix and label files, which have no join key and are aligned by line number."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, concat_ws, get, isnull, lit, when

from starcast.concurrency import run_concurrently
from starcast.functions.numbers import DECIMAL_PATTERN, is_finite, parse_decimal
from starcast.functions.text import split_leading_fields
from starcast.operators.frames import require_empty, with_columns_once
from starcast.operators.numbering import align_by_position, number_rows
from starcast.sources.lines import read_lines, sort_for_writing
from starcast.sources.ratings import read_ratings
from starcast.sources.tables import is_table

MATRIX_COLUMNS = tuple(f"f{i}" for i in range(10))


def parse_matrix(
    lines_df: DataFrame,
    columns: Sequence[str] = MATRIX_COLUMNS,
    strip_quotes: bool = False,
) -> DataFrame:
    """Replace `line` with a `valid` flag and numeric feature columns, ignoring extra fields.

    A line is valid if it starts with one finite decimal per column. Otherwise all features are
    null and `bad_line` holds the original text.
    """
    line = btrim("line", lit("'")) if strip_quotes else col("line")
    line_pattern = rf"\A(?:{DECIMAL_PATTERN}(?:,|\z)){{{len(columns)}}}"
    split_df = lines_df.withColumn(
        "_fields",
        when(line.rlike(line_pattern), split_leading_fields(line, len(columns))),
    )
    features = {
        name: get("_fields", i).cast("double") for i, name in enumerate(columns)
    }
    is_valid = reduce(operator.and_, map(is_finite, columns)).eqNullSafe(True)
    return (
        with_columns_once(split_df, **features)
        .withColumn("valid", is_valid)
        .select(
            *(name for name in lines_df.columns if name != "line"),
            "valid",
            *(when(col("valid"), col(name)).alias(name) for name in columns),
            when(~col("valid"), col("line")).alias("bad_line"),
        )
    )


def read_matrix(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = MATRIX_COLUMNS,
    *,
    strip_quotes: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read, number and parse every matrix line. With `strict`, raise if any line is invalid."""
    matrix_df = parse_matrix(read_lines(spark, path), columns, strip_quotes)
    if strict:
        invalid_df = matrix_df.filter(~col("valid")).select("row_no")
        require_empty(invalid_df, f"{path} has lines without {len(columns)} numbers")
    return matrix_df


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read one numbered `label` per line, keeping non-numeric text in `bad_label_line`."""
    labels_df = read_lines(spark, path).withColumn("label", parse_decimal(col("line")))
    bad_line = when(isnull("label"), col("line")).alias("bad_label_line")
    return labels_df.select("row_no", "file_pos", "label", bad_line)


def read_rating_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read `stars` from each data line of a rating file as a numbered `label`."""
    labels_df = read_ratings(spark, path).select(
        "file_pos", col("stars").alias("label")
    )
    if is_table(path):
        return number_rows(labels_df)
    return labels_df.select(col("file_pos").alias("row_no"), "*")


def align_labels(
    matrix_df: DataFrame, labels_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Join matrix rows to labels by position, setting `status` to `ok` or an error reason.

    Invalid lines keep their position, so later rows stay aligned. With `strict`, raise if the row
    counts differ.
    """
    status = (
        when(col("matrix_pos").isNull() | col("label_pos").isNull(), "unpaired")
        .when(~col("valid"), "bad_features")
        .when(col("label").isNull(), "bad_label")
        .otherwise("ok")
    )
    aligned_df = align_by_position(
        matrix_df.withColumnRenamed("file_pos", "matrix_pos"),
        labels_df.withColumnRenamed("file_pos", "label_pos"),
    ).withColumn("status", status)
    if strict:
        unpaired_df = aligned_df.filter(col("status") == "unpaired").select("row_no")
        require_empty(
            unpaired_df, "matrix and labels differ in length, leaving unpaired lines"
        )
    return aligned_df.drop("valid")


def write_matrix(
    examples_df: DataFrame, columns: Sequence[str], matrix_path: str, labels_path: str
) -> None:
    """Write the columns as a matrix and `stars` as its labels, both in `file_pos` order."""

    def write_columns(fields: Sequence[str], path: str) -> None:
        sort_for_writing(examples_df).select(concat_ws(",", *fields)).write.text(path)

    run_concurrently(
        examples_df.sparkSession,
        lambda: write_columns(columns, matrix_path),
        lambda: write_columns(["stars"], labels_path),
    )
