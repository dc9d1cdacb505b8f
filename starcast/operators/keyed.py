"""Per-key operators. Aggregations reduce hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from starcast.operators.frames import union_all


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "file_pos",
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order_col`, preserving nulls, plus any extra aggregates.

    `order_col` must be unique within a key. Rows are partially aggregated map-side and the result
    doesn't depend on arrival order, so this also works on streaming DataFrames.
    """
    latest = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.groupBy(*keys).agg(*latest, *extra_aggs)


def count_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count each table's rows for every non-null key in any table, using a single shuffle."""
    tagged_df = union_all(
        df.select(key, lit(1).alias(name)) for name, df in tables.items()
    )
    counts = [count(name).alias(name) for name in tables]
    return tagged_df.filter(col(key).isNotNull()).groupBy(key).agg(*counts)


def sum_per_key(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Union the tables and sum by key. All non-key columns must be counts or sums."""
    totals = [F.sum(name).alias(name) for name in tables[0].columns if name not in keys]
    return union_all(tables).groupBy(*keys).agg(*totals)


def lookup(df: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left join a dimension table that has one row per key. Unmatched keys get nulls.

    Use `salting.salted_lookup` if `df` may contain hot keys.
    """
    value_cols = [name for name in dimension.columns if name not in keys]
    return df.join(dimension, list(keys), "left").select(*df.columns, *value_cols)


def join_counts(base_df: DataFrame, key: str, *count_dfs: DataFrame) -> DataFrame:
    """Left join counts to `base_df`, filling missing counts with 0 and ignoring other keys."""
    result = base_df
    for count_df in count_dfs:
        result = lookup(result, count_df, key).fillna(
            0, [c for c in count_df.columns if c != key]
        )
    return result


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with a 1-based `rank_no` column.

    For `k` up to 1,000, Spark applies the per-key limit map-side, before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the global top `k` rows with a 1-based `rank_no`. The limit precedes the window."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank_no", rank)


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing matched rows in full and inserting new keys.

    Both inputs must have one row per key. The `action` column records each row's outcome:
    `inserted`, `updated`, `unchanged` (matched with equal values) or `kept` (not in `updates_df`).
    """
    values = struct(*(name for name in target_df.columns if name != key))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.select(key, values.alias("old"))
        .join(updates_df.select(key, values.alias("new")), key, "full")
        .select(key, coalesce(new, old).alias("merged"), action.alias("action"))
        .select(key, "merged.*", "action")
    )
