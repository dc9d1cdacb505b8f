"""Tokenization and word counts for text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, explode

from starcast.functions.text import words
from starcast.operators.frames import limit_sketch_partitions, create_small_df
from starcast.operators.keyed import lookup


def tokenize(df: DataFrame, column: str = "text") -> DataFrame:
    """Explode text into one row per `word`, keeping the other columns. Null text yields no rows."""
    return df.withColumn("word", explode(words(column))).drop(column)


def count_words(df: DataFrame, column: str = "text") -> DataFrame:
    """Return the count `n` of each `word` in a batch or streaming DataFrame."""
    return (
        tokenize(df.select(column), column).groupBy("word").agg(count("*").alias("n"))
    )


def frequent_words(
    df: DataFrame, column: str = "text", share: float = 0.001
) -> DataFrame:
    """Return words making up at least `share` of all tokens, without shuffling the vocabulary.

    A heavy-hitter sketch with `2 / share` counters finds candidates with no false negatives.
    A second pass counts them and groups all other words under a null key, so memory use,
    broadcast size, shuffle size and collected rows are bounded by the sketch size.
    """
    tokens_df = tokenize(df.select(column), column)
    candidates = (
        limit_sketch_partitions(tokens_df)
        .freqItems(["word"], support=share / 2)
        .first()[0]
    )
    spark = df.sparkSession
    candidates_df = create_small_df(
        spark, [(word, word) for word in candidates], "word string, kept string"
    )
    counts = dict(
        lookup(tokens_df, broadcast(candidates_df), "word")
        .groupBy("kept")
        .count()
        .collect()
    )
    total = sum(counts.values())
    counts.pop(None, None)
    frequent_rows = [
        (word, total, n) for word, n in counts.items() if n / total >= share
    ]
    return create_small_df(
        spark, frequent_rows, "word string, total_words bigint, approx_n bigint"
    )
