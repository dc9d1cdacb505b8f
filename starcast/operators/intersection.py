"""Skew-aware list intersection for many pairs of keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
)

from starcast.concurrency import run_concurrently
from starcast.operators.frames import union_all
from starcast.operators.lists import collect_arrays, explode_arrays, estimate_task_count
from starcast.operators.salting import HotKeys, build_key_filter
from starcast.storage.scratch import materialize_compact

STEPS_PER_SALT = 1_000_000
ROWS_PER_TASK = 1_000_000
STEPS_PER_ROW = 1024

# Aggregates each pair's rows, given the grouping columns.
Summary = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_common_members(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    member_col: str,
    agg_fn: Summary | None = None,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """For each pair of keys, return one row per `member_col` value present in both keys' lists.

    The first four columns of `pairs` are the `left` key, the `right` key and their list lengths.
    The lengths only guide execution, and a null length means an empty list. Extra columns are
    passed through; `id_cols` names those that distinguish duplicates of the same pair.

    Each pair scans its shorter list and looks the members up in the longer one, so a frequent key
    with a long list never costs its pair count times its list length. Keys are salted by the total
    number of lookups for their pairs, since Spark can't detect that skew from join input sizes.

    If `agg_fn` is given, its result is returned instead of the members. The aggregation runs in
    the same tasks that find the matches.
    """
    keys, (left_size, right_size, *extra_cols) = pairs.columns[:2], pairs.columns[2:]
    pair_cols = [*keys, *id_cols]
    plan_df = pairs.dropna(subset=[*keys, left_size, right_size]).select(
        *keys,
        *extra_cols,
        (col(left_size) <= col(right_size)).alias("by_left"),
        least(left_size, right_size).alias("steps"),
    )
    plan_df = materialize_compact(plan_df, "routes")
    *hot_keys, all_by_left = run_concurrently(
        pairs.sparkSession,
        *(
            partial(HotKeys.find, plan_df, [key], F.sum("steps"), STEPS_PER_SALT)
            for key in keys
        ),
        plan_df.filter("NOT by_left").isEmpty,
    )

    def intersect(
        pairs_df: DataFrame, lists: Sequence[DataFrame], short: int, long: int
    ) -> DataFrame:
        if agg_fn is None:
            probe_df = (
                hot_keys[short]
                .join(pairs_df, lists[short], [keys[short]], "inner", pair_cols)
                .drop("steps")
            )
            return hot_keys[long].join(
                probe_df, lists[long], [keys[long], member_col], "inner", pair_cols
            )
        (n_probes,), *row_counts = run_concurrently(
            pairs.sparkSession,
            pairs_df.agg(F.sum("steps")).first,
            *(df.count for df in lists),
        )
        n_tasks = estimate_task_count(
            pairs.sparkSession, (n_probes or 0) + max(row_counts), ROWS_PER_TASK
        )
        salted_df = hot_keys[short].deal(pairs_df.drop("steps"), pair_cols)
        probe_df = _join_chunked_lists(
            salted_df, lists[short], keys[short], hot_keys[short], n_tasks
        )
        salted_df = hot_keys[long].deal(probe_df, pair_cols)
        array_cols = lists[short].drop(keys[short], member_col).columns
        matched_df = _explode_and_join(
            salted_df,
            array_cols,
            lists[long],
            keys[long],
            member_col,
            hot_keys[long],
            n_tasks,
        )
        return agg_fn(matched_df, [*pair_cols, *hot_keys[long].salt]).drop(
            *hot_keys[long].salt
        )

    left_result = intersect(
        plan_df.filter("by_left").drop("by_left"), (left, right), 0, 1
    )
    if all_by_left:
        return left_result
    # Often only a few pairs remain, so prefilter the lists to avoid a second full shuffle.
    right_pairs = materialize_compact(
        plan_df.filter("NOT by_left").drop("by_left"), "routes"
    )
    pruned_lists = [
        build_key_filter(right_pairs, key)(df) for key, df in zip(keys, (left, right))
    ]
    return left_result.unionByName(intersect(right_pairs, pruned_lists, 1, 0))


def _join_chunked_lists(
    pairs: DataFrame, rows: DataFrame, key: str, hot_keys: HotKeys, n_tasks: int
) -> DataFrame:
    """Join salted pairs to their key's rows, chunked into arrays of at most `STEPS_PER_ROW`."""
    join_keys = [key, *hot_keys.salt]
    sorted_df = (
        hot_keys.repeat(rows)
        .repartition(n_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    chunk_id = floor(monotonically_increasing_id() / STEPS_PER_ROW)
    chunks_df = collect_arrays(
        sorted_df.withColumn("_block", chunk_id), *join_keys, "_block"
    )
    return (
        pairs.repartition(n_tasks, *join_keys)
        .join(chunks_df.hint("merge"), join_keys)
        .drop("_block", *hot_keys.salt)
    )


def _explode_and_join(
    probe_df: DataFrame,
    array_cols: Sequence[str],
    table: DataFrame,
    key: str,
    member_col: str,
    hot_keys: HotKeys,
    n_tasks: int,
) -> DataFrame:
    """Explode the salted pairs' `member_col` and `array_cols`, and join each member to `table`.

    Unlike a regular join, this leaves the result partitioned by `key` and salt only, so a pair's
    members can be aggregated without another shuffle.
    """
    if hot_keys.salt:
        # Repartition first: if a hot key's list is in one file, one task would replicate all of it.
        hot_df, non_hot_df = hot_keys.split(table)
        table = hot_df.repartition(n_tasks, member_col).unionByName(non_hot_df)
    lookup_df = hot_keys.repeat(table).withColumns(
        {member_col: array(member_col), "_listed": lit(True)}
    )
    combined_df = union_all([probe_df, lookup_df]).repartition(
        n_tasks, key, *hot_keys.salt
    )
    window = Window.partitionBy(key, *hot_keys.salt, member_col)
    value_exprs = {
        name: F.max(name).over(window) for name in table.drop(key, member_col).columns
    }
    exploded_df = explode_arrays(combined_df, [member_col, *array_cols])
    joined_df = exploded_df.withColumns(
        {**value_exprs, "_found": F.max("_listed").over(window)}
    )
    return joined_df.filter(col("_found") & isnull("_listed")).drop("_found", "_listed")
