"""Word count job for text files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starcast.operators.words import count_words
from starcast.sources.lines import scan_lines
from starcast.storage.versions import Version, VersionedFolder


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str
) -> Version:
    """Count the words in a text file or folder and publish the result as the `words` table."""
    counts = count_words(scan_lines(spark, input_path), "line")
    return VersionedFolder(spark, output_path).publish_tables(words=counts)
