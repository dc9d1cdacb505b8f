"""Column expressions for attributes derived from profile and review fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    length,
    lit,
    regexp_substr,
    size,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType

SECONDS_PER_DAY = 86_400


def vote_total() -> Column:
    """Sum a user's useful, funny and cool votes. Return null if any is null or the sum overflows."""
    useful, funny, cool = (
        col(c).cast("decimal(20,0)") for c in ("useful", "funny", "cool")
    )
    return (useful + funny + cool).try_cast("bigint")


def leading_year(date_text: Column | str) -> Column:
    """Parse the first four characters as a year. Return null unless all are ASCII digits."""
    return regexp_substr(date_text, lit(r"\A[0-9]{4}")).cast("int")


def entry_count(df: DataFrame, column: str) -> Column:
    """Return the length of a map, array or string column, or 0 if the value is null."""
    size_fn = length if isinstance(df.schema[column].dataType, StringType) else size
    return when(col(column).isNull(), 0).otherwise(size_fn(column))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month, regardless of the session time zone."""
    epoch_day = floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")
