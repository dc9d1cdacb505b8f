"""Running totals per key that tolerate arbitrary key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from starcast.operators.keyed import sum_per_key
from starcast.storage.scratch import materialize


def exclusive_running_totals(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """For each distinct (`key`, `order_col`), sum the other columns over the key's preceding rows.

    A range sort splits large keys across partitions. One window runs within each partition and a
    second runs over the key's partition totals, so neither processes all rows of a large key.
    """
    value_cols = [name for name in df.columns if name not in (key, order_col)]
    totals_df = sum_per_key([key, order_col], df).orderBy(key, order_col)
    totals_df = materialize(
        totals_df.withColumn("_stretch", spark_partition_id()), "steps"
    )

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(frame), lit(0))

    partition_cols = [key, "_stretch"]
    offset_window = Window.partitionBy(key).orderBy("_stretch")
    local_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    offsets_df = sum_per_key(partition_cols, totals_df.drop(order_col)).select(
        *partition_cols,
        struct(*(sum_preceding(c, offset_window).alias(c) for c in value_cols)).alias(
            "_carry"
        ),
    )
    sums = (
        (col("_carry")[c] + sum_preceding(c, local_window)).alias(c) for c in value_cols
    )
    return totals_df.join(offsets_df, partition_cols).select(key, order_col, *sums)
