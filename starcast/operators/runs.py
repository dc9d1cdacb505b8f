"""Batched lookups for clustered data, where adjacent rows mostly share a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    first,
    floor,
    isnull,
    monotonically_increasing_id,
)

from starcast.operators.frames import union_all
from starcast.operators.lists import estimate_task_count
from starcast.storage.scratch import materialize_compact

ROWS_PER_RUN = 65_536
ROWS_PER_TASK = 250_000


def batched_lookup(rows: DataFrame, dimension: DataFrame, **keys: str) -> DataFrame:
    """Replace key columns with their values from `dimension`, or null for unmatched keys.

    `keys` maps output column names to key columns, and `dimension` holds unique keys and their
    values. Keys are deduplicated within each batch of consecutive rows, which avoids join skew.
    The rows are shuffled once, before values are added, and each batch stays in one partition.
    """
    batch_id = floor(monotonically_increasing_id() / ROWS_PER_RUN)
    # Materialize so that both branches of the plan see the same batch IDs.
    batched_df = materialize_compact(rows.withColumn("_run", batch_id), "runs")
    keys_df = batched_df.select(
        "_run", explode(array(*keys.values())).alias("_key")
    ).distinct()
    lookup_df = keys_df.join(dimension.toDF("_key", "_value"), "_key")
    n_tasks = estimate_task_count(rows.sparkSession, batched_df.count(), ROWS_PER_TASK)
    result = union_all([batched_df, lookup_df]).repartitionByRange(n_tasks, "_run")
    for output_col, key in keys.items():
        window = Window.partitionBy("_run", coalesce(key, "_key"))
        result = result.withColumn(
            output_col, first("_value", ignorenulls=True).over(window)
        )
    return result.filter(isnull("_key")).drop("_run", "_key", "_value", *keys.values())
