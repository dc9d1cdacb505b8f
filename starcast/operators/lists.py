"""Pack groups of rows into parallel arrays of primitive values to reduce shuffle size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, get, posexplode, struct

MIN_TASKS = 16


def collect_arrays(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and collect the other columns into parallel arrays. Groups must be small."""
    value_cols = [name for name in df.columns if name not in keys]
    grouped_df = df.groupBy(*keys).agg(collect_list(struct(*value_cols)).alias("_rows"))
    return grouped_df.select(
        *keys, *(col("_rows")[name].alias(name) for name in value_cols)
    )


def explode_arrays(
    df: DataFrame, array_cols: Sequence[str], pos_col: str = "_place"
) -> DataFrame:
    """Explode parallel arrays into one row per element. Set `pos_col` to keep the array index."""
    first, *rest = array_cols
    other_cols = (name for name in df.columns if name != first)
    exploded_df = df.select(*other_cols, posexplode(first).alias(pos_col, first))
    return exploded_df.withColumns({name: get(name, pos_col) for name in rest}).drop(
        "_place"
    )


def estimate_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Estimate the task count from the number of rows to process.

    Packed arrays are cheap to shuffle but expensive to process, which Spark can't anticipate.
    """
    return max(
        MIN_TASKS,
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / rows_per_task),
    )
