"""Tests for the rating matrix and k-core extraction."""

from collections import Counter

from starcast.collaborative import ratings
from starcast.collaborative.ratings import RatingMatrix
from starcast.jobs.rating_files import extract_core
from starcast.session import settings
from tests.support import (
    assert_same_rows,
    add_file_positions,
    create_ratings_df,
    collect_rows,
    run_with_stage_metrics,
    count_shuffle_read_rows,
    write_tables,
)


def test_core_extraction_does_not_reshuffle_ratings_every_iteration(spark, tmp_path):
    core = [
        (f"u{u}", f"b{(u + b) % 1000}", 4.0) for u in range(1000) for b in range(30)
    ]
    chain = [(f"chained {i}", f"link {i + b}", 2.0) for i in range(3) for b in (0, 1)]
    rows = add_file_positions([*core, *chain, ("u0", "link 3", 1.0)])
    # Write one file per CPU core so the scan itself needs no shuffle.
    write_tables(
        tmp_path, {"train_ratings": rows}, spark.sparkContext.defaultParallelism
    )
    path = f"{tmp_path}/train_ratings.parquet"
    output_dir, versions = str(tmp_path / "core"), []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        stages = run_with_stage_metrics(
            spark, lambda: versions.append(extract_core(spark, path, output_dir, 2, 2))
        )
    assert_same_rows(
        collect_rows(versions[0].read("core")), [(*row, 30, 30) for row in core]
    )
    assert count_shuffle_read_rows(stages) < 6 * len(rows)


def test_salted_hot_keys_get_a_single_index_count_and_mean(spark, monkeypatch):
    monkeypatch.setattr(ratings, "ROWS_PER_SALT", 5)
    pairs = [(u, b) for u in range(20) for b in range(20) if u * b == 0 or u == b]
    rows = [(f"u{u}", f"b{b}", float(b % 5)) for u, b in pairs]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matrix = RatingMatrix.from_rows(create_ratings_df(spark, rows + rows[:1] * 30))
    counts = Counter(entity_id for row in rows for entity_id in row[:2])
    columns = (
        "user_id",
        "business_id",
        "rating",
        "user_n",
        "business_n",
        "business_mean",
    )
    assert_same_rows(
        collect_rows(matrix.with_pair_ids(matrix.entries).select(*columns)),
        [
            (user, business, stars, counts[user], counts[business], stars)
            for user, business, stars in rows
        ],
    )
    ordered_ids = [
        row["business_id"] for row in matrix.businesses.orderBy("business_no").collect()
    ]
    assert ordered_ids == sorted(f"b{b}" for b in range(20))
