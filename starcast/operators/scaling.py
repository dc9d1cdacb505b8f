"""Min-max scaling."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starcast.operators.frames import create_small_df


class Range(NamedTuple):
    """A column's non-null count, minimum and maximum."""

    n: int
    low: float | None
    high: float | None

    @property
    def width(self) -> float | None:
        """The maximum minus the minimum, or None if there are no values."""
        return self.high - self.low if self.n else None

    def scale(self, column: str) -> Column:
        """Scale `column` from this range to [0, 1], or to 0 if the width is 0. Preserves nulls."""
        value = col(column).cast("double")
        if not self.width:
            return when(value.isNotNull(), 0.0)
        if math.isinf(self.width):
            return (value / 2 - self.low / 2) / (self.high / 2 - self.low / 2)
        return (value - self.low) / self.width


def compute_ranges(df: DataFrame, columns: Iterable[str]) -> dict[str, Range]:
    """Compute the range of each column in a single pass."""
    aggs = [
        struct(
            count(name), F.min(name).cast("double"), F.max(name).cast("double")
        ).alias(name)
        for name in columns
    ]
    return {
        name: Range(*stats) for name, stats in df.agg(*aggs).first().asDict().items()
    }


def ranges_table(spark: SparkSession, ranges: Mapping[str, Range]) -> DataFrame:
    """Convert `ranges` to a DataFrame with one row per feature."""
    rows = [(feature, *stats, stats.width) for feature, stats in sorted(ranges.items())]
    schema = "feature string, n bigint, min_value double, max_value double, value_range double"
    return create_small_df(spark, rows, schema)


def with_scaled(df: DataFrame, **source_cols: str) -> DataFrame:
    """Add min-max scaled columns, specified as `output_name=source_column`.

    The ranges are computed from `df` itself, so it is read twice.
    """
    ranges = compute_ranges(df, source_cols.values())
    scaled_cols = {
        name: ranges[source].scale(source) for name, source in source_cols.items()
    }
    return df.withColumns(scaled_cols)
