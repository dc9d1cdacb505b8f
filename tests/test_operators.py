"""Tests for the general-purpose operators against plain Python reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as search_settings
from pyspark.sql.functions import col

from starcast.operators import keyed, numbering
from starcast.operators import intersection
from starcast.operators.binning import compute_quantile_edges
from starcast.operators.frames import create_small_df
from starcast.operators.intersection import find_common_members
from starcast.operators.moments import compute_moments
from starcast.operators.running import exclusive_running_totals
from starcast.operators.scaling import with_scaled
from starcast.operators.vectors import sum_over_partitions
from starcast.operators.words import frequent_words
from starcast.session import settings
from tests.support import assert_same_rows, collect_rows

few_examples = search_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
finite_floats = strategies.floats(allow_nan=False, allow_infinity=False)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 9, None, "new"), ("a", 1, 5.0, "old"), (None, 3, 1.0, None)]
    df = create_small_df(spark, rows, "key string, file_pos bigint, x double, y string")
    assert_same_rows(
        collect_rows(keyed.latest_per_key(df, ["key"])), [rows[0], rows[2]]
    )


def test_upsert_reports_change_type_for_each_row(spark):
    target_df = create_small_df(
        spark, [(1, 1), (2, None), (3, None), (4, 4)], "key int, x int"
    )
    changes_df = create_small_df(
        spark, [(2, None), (3, 3), (4, None), (5, None)], "key int, x int"
    )
    expected = [
        (1, 1, "kept"),
        (2, None, "unchanged"),
        (3, 3, "updated"),
        (4, None, "updated"),
    ]
    expected.append((5, None, "inserted"))
    assert_same_rows(collect_rows(keyed.upsert(target_df, changes_df, "key")), expected)


@few_examples
@given(
    strategies.sets(strategies.integers(-(2**63), 2**63 - 1)), strategies.integers(1, 9)
)
def test_row_numbers_do_not_depend_on_partitioning(spark, positions, n_partitions):
    df = create_small_df(spark, zip(positions), "file_pos bigint").repartition(
        n_partitions
    )
    with settings(spark, NO_COALESCE_CONF):
        assert sorted(collect_rows(numbering.number_rows(df))) == list(
            enumerate(sorted(positions), 1)
        )


def test_dense_index_orders_ids_by_code_point(spark):
    ids = ["a", "Z", "", "é", "～", "🍜", "a", None, *(f"k{i}" for i in range(200))]
    with settings(spark, NO_COALESCE_CONF):
        index_df = numbering.dense_index(
            create_small_df(spark, zip(ids), "key string"), "key"
        )
    assert dict(index_df.collect()) == {
        key: i for i, key in enumerate(sorted(set(ids) - {None}))
    }


@few_examples
@given(strategies.lists(strategies.none() | finite_floats))
def test_scaled_values_lie_between_zero_and_one(spark, values):
    for value, scaled in with_scaled(
        create_small_df(spark, zip(values), "x double"), s="x"
    ).collect():
        assert scaled is None if value is None else 0 <= scaled <= 1


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("double", {7.0: 0.0, None: None}),
        ("double", {-1.7e308: 0.0, 0.0: 0.5, 1.7e308: 1.0}),
        ("bigint", {-(2**63): 0.0, 0: 0.5, 2**63 - 1: 1.0}),
    ],
)
def test_scaling_handles_zero_and_extreme_ranges(spark, kind, expected):
    df = create_small_df(spark, zip(expected), f"x {kind}")
    assert dict(with_scaled(df, s="x").collect()) == expected


def test_moments_preserve_precision_for_near_constant_column(spark):
    noise = np.random.default_rng(0).normal(size=(500, 2))
    data = np.column_stack(
        [1 - 1e-9 * noise[:, 0], noise.sum(axis=1), np.full(500, 0.1)]
    )
    df = create_small_df(
        spark, data.tolist(), "x double, y double, same double"
    ).repartition(5)
    moments = compute_moments(df, df.columns)
    assert moments.correlation(0, 1) == pytest.approx(
        np.corrcoef(data[:, :2].T)[0, 1], rel=1e-9
    )
    assert moments.correlation(1, 2) is None


def test_vectors_are_summed_with_multilevel_tree_aggregation(spark):
    df = spark.range(1000, numPartitions=11).select(col("id").cast("double"))

    def count_and_sum(blocks):
        return sum(
            (np.array([len(block), block.sum()]) for block in blocks), np.zeros(2)
        )

    assert sum_over_partitions(df, count_and_sum, 11, fan_in=3).tolist() == [
        1000,
        499_500,
    ]


@pytest.mark.parametrize("steps_per_salt", [intersection.STEPS_PER_SALT, 20])
def test_common_members_are_found_from_either_side(spark, monkeypatch, steps_per_salt):
    monkeypatch.setattr(intersection, "STEPS_PER_SALT", steps_per_salt)
    rng = random.Random(1)
    left, right = (
        {key: rng.sample(range(30), key * 4) for key in range(7)} for _ in range(2)
    )
    pairs = [(a, b, 4 * a, 4 * b) for a in range(8) for b in range(8)]

    def create_members_df(members_by_key, key_col):
        rows = [
            (key, member)
            for key, members in members_by_key.items()
            for member in members
        ]
        return create_small_df(spark, rows, f"{key_col} int, member int")

    pairs_df = create_small_df(spark, pairs, "a int, b int, a_size int, b_size int")
    actual_df = find_common_members(
        pairs_df, create_members_df(left, "a"), create_members_df(right, "b"), "member"
    )
    expected = [
        (a, b, m) for a in left for b in right for m in set(left[a]) & set(right[b])
    ]
    assert_same_rows(collect_rows(actual_df.select("a", "b", "member")), expected)


def test_frequent_words_are_found_when_vocabulary_far_exceeds_sketch_size(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.3))}" for _ in range(20_000)] + [""] * 300
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    df = create_small_df(spark, zip([*texts, None]), "text string").repartition(6)
    counts = Counter(words)
    assert len(counts) > 1000
    expected = [
        (word, len(words), n) for word, n in counts.items() if n >= 0.01 * len(words)
    ]
    assert_same_rows(collect_rows(frequent_words(df, share=0.01)), expected)


def test_quantile_bins_stay_balanced_with_outlier_and_isolate_rare_value(spark):
    df = spark.range(4000).selectExpr(
        "if(id = 0, 0D, 1 - id * 1e-12) AS squeezed",
        "double(id = 7) AS rare",
        "0.5D AS constant",
    )
    edges = compute_quantile_edges(df, df.columns, max_bins=8)
    bin_sizes = np.bincount(
        np.searchsorted(edges["squeezed"], df.toPandas()["squeezed"])
    )
    assert bin_sizes == pytest.approx([500] * 8, abs=20)
    assert (edges["rare"], edges["constant"]) == ([0.5], [])
    assert edges == compute_quantile_edges(df.repartition(5), df.columns, max_bins=8)


def test_running_totals_carry_over_when_key_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 9, 2) AS key", "id div 18 AS time", "id AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(exclusive_running_totals(df, "key", "time"))
    rows = collect_rows(df)
    key_time_pairs = {row[:2] for row in rows}
    expected = [
        (*pair, sum(n for k, t, n in rows if k == pair[0] and t < pair[1]))
        for pair in key_time_pairs
    ]
    assert_same_rows(actual, expected)
