"""Tests for looking up keys once per batch of rows."""

from starcast.operators import runs
from tests.support import assert_same_rows, collect_rows


def test_batched_lookup_preserves_rows_with_duplicate_null_and_unmatched_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(runs, "ROWS_PER_RUN", 4)
    names = {1: "one", 2: "two", 3: None, 4: "unused"}
    keys = [1, 1, 2, 3, 9, None]
    rows = [(i % 2, a, b) for i in range(3) for a in keys for b in keys]
    fact_df = spark.createDataFrame(rows, "kept int, a bigint, b bigint")
    dimension_df = spark.createDataFrame(list(names.items()), "key bigint, name string")
    actual_df = runs.batched_lookup(fact_df, dimension_df, first="a", second="b")
    assert actual_df.columns == ["kept", "first", "second"]
    assert_same_rows(
        collect_rows(actual_df), [(i, names.get(a), names.get(b)) for i, a, b in rows]
    )
