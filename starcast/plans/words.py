"""Tokenization and word frequency queries on review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.frames import ensure_min_partitions
from starcast.operators.words import count_words, frequent_words, tokenize
from starcast.sources.tables import read_table


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into one row per word."""
    return tokenize(read_table(spark, data_dir, "reviews").select("review_id", "text"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each space-separated word in the reviews."""
    return count_words(
        ensure_min_partitions(read_table(spark, data_dir, "reviews").select("text"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.1% in the reviews, using bounded memory."""
    return frequent_words(
        ensure_min_partitions(read_table(spark, data_dir, "reviews").select("text"))
    )
