"""Assign consecutive row numbers without a single-partition window.

Each task numbers its own rows, and the result is materialized so that task retries can't change
the numbering. Each contiguous run of rows is then offset by the total size of the preceding runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from starcast.operators.salting import get_broadcast_threshold
from starcast.storage.scratch import materialize

# Enough for 250 TB of input in 128 MB splits. The offsets table then takes 48 MB.
MAX_BROADCAST_RUNS = 2_000_000
_TASK_SHIFT = 33


def number_runs(
    df: DataFrame, run_keys: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign row numbers ordered by `run_keys`, preserving input order within each run.

    A run is a contiguous block of rows produced by one task, such as a file split or a sorted
    partition. Three values per run are collected to the driver, and the run keys are dropped. Rows
    are shuffled only if broadcast joins are disabled or the run count exceeds `MAX_BROADCAST_RUNS`.
    """
    indexed_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id()), "numbered"
    )
    # The upper bits of `_serial` identify the task, so the hash need only be unique within a task.
    task_id = shiftright("_serial", _TASK_SHIFT)
    run_id = xxhash64(*run_keys)
    aggs = (
        F.min(run_id).alias("run"),
        F.min("_serial").alias("first"),
        count("*").alias("size"),
    )
    runs_df = (
        indexed_df.groupBy(*run_keys)
        .agg(*aggs)
        .coalesce(1)
        .sortWithinPartitions(*run_keys)
    )
    run_ids, first_ids, sizes = (
        column.to_numpy() for column in runs_df.drop(*run_keys).toArrow().columns
    )
    offsets = start + sizes.cumsum() - sizes - first_ids
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_task": first_ids >> _TASK_SHIFT, "_id": run_ids, "_shift": offsets})
    )
    if (
        len(run_ids) <= MAX_BROADCAST_RUNS
        and get_broadcast_threshold(df.sparkSession) >= 0
    ):
        offsets_df = broadcast(offsets_df)
    return indexed_df.join(
        offsets_df, (task_id == col("_task")) & (run_id == col("_id"))
    ).select(
        (col("_serial") + col("_shift")).alias(output_col),
        *(column for column in df.columns if column not in run_keys),
    )


def number_partitions(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Assign row numbers in partition order, preserving row order within each partition."""
    return number_runs(
        df.withColumn("_run", spark_partition_id()), ["_run"], output_col, start
    )


def number_rows(
    df: DataFrame,
    order_col: str = "file_pos",
    output_col: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Assign row numbers ordered by `order_col`, whose values must be unique."""
    return number_partitions(df.orderBy(order_col), output_col, start)


def compact_monotonic_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Shrink the gaps between partitions in a materialized `monotonically_increasing_id` column."""
    row_offset = col(id_col) % (1 << _TASK_SHIFT)
    stride = (df.agg(F.max(row_offset)).first()[0] or 0) + 1
    return df.withColumn(id_col, shiftright(id_col, _TASK_SHIFT) * stride + row_offset)


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """Map each distinct non-null key to a 0-based `idx`, in ascending code point order."""
    keys_df = df.select(key).dropna().distinct()
    return number_rows(keys_df, key, "idx", start=0).select(key, "idx")


def align_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two DataFrames on `row_no`, keeping the extra rows of the longer one."""
    return left.join(right, "row_no", "full")
