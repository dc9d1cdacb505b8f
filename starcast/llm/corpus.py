"""Corpus table access, and the id and null-text handling shared by all operators.

A documents table has `doc_id` and `text` columns. Operators read no other columns unless
documented, so additional columns can have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from starcast.operators.frames import ensure_min_partitions
from starcast.sources.tables import table_path
from starcast.storage.scratch import materialize, materialize_result

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus folder: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(table_path(folder, table_name))


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a bigint and `text_or_empty` as `text`, followed by any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Ensure enough partitions to use all cores, and limit Arrow batches to a few megabytes.

    Spark's default 64 MB batches are held in several off-heap copies. If the session has no batch
    size configured, the smaller size is set and never restored, since evaluation is lazy.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return ensure_min_partitions(df)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, as required by operators that reference documents by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest text is kept, with
    the other columns as tiebreakers. The ids are checked first, so a table without duplicates
    avoids shuffling its full rows.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def bounded_sample(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Sample up to `n` rows deterministically, taking the smallest hashes of their unique keys.

    Rows are prefiltered by hash, so the final top-n task sees only about `2 * n` rows.
    """
    df = materialize(df, "population")
    key_hash = xxhash64(*keys)
    fraction = (2 * n + 1000) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(n)


def without(docs: DataFrame, find_excluded: Callable[[], DataFrame]) -> DataFrame:
    """Deduplicate documents by id and drop those returned by `find_excluded`, keeping all columns.

    Only the excluded ids stay materialized, and their actual size determines the join strategy.
    """
    excluded_ids = materialize_result(
        docs.sparkSession, lambda: find_excluded().select("doc_id"), "ids"
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
