"""Column expressions for tokenizing text and splitting delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, split


def words(text: Column | str) -> Column:
    """Split text on single spaces and line breaks, keeping empty tokens.

    CRLF counts as one line break. Case, punctuation, tabs and non-breaking spaces are preserved.
    """
    return split(text, r"\r\n|[ \r\n]", -1)


def split_leading_fields(line: Column | str, n_fields: int) -> Column:
    """Return the first `n_fields` comma-separated fields, followed by the unsplit remainder.

    Quotes are treated as ordinary characters.
    """
    return split(line, ",", n_fields + 1)


def field_at(fields: Column | str, index: int) -> Column:
    """Return the field at the zero-based `index`, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))
