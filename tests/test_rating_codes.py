"""Tests for packing a business index and its rating into one value for the shuffle."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from starcast.collaborative import similarity
from starcast.collaborative.ratings import RatingMatrix
from starcast.collaborative.similarity import PearsonSimilarity
from starcast.plans.collaborative_sql import ITEM_SIMILARITY
from starcast.sources.site import Site
from tests.support import (
    assert_same_rows,
    measure_shuffle_and_output_bytes,
    add_file_positions,
    run_sql,
    write_tables,
)
from tests.test_collaborative import named


def test_bytes_per_co_rating_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TERMS_PER_TASK", 50_000)
    ratings_df = spark.range(60_000).selectExpr(
        "string(id div 60) AS user_id",
        "string(pmod(hash(id), 5000)) AS business_id",
        "pmod(xxhash64(id), 10) / 2 AS stars",
    )
    matrix = RatingMatrix.from_rows(ratings_df)
    total_bytes = measure_shuffle_and_output_bytes(
        spark, lambda: PearsonSimilarity().compute(matrix).count()
    )
    assert total_bytes / (60_000 * 59 / 2) < 5


@pytest.mark.parametrize("shift", [0, 2**40])
def test_encoding_preserves_arbitrary_ratings_and_large_indices(spark, tmp_path, shift):
    rng = random.Random(6)
    stars = [1.0, 2.5, 4.25, 5.0, 10 / 3, 0.1, -7.0, 11.0, 12.0]
    pairs = [(u, b) for u in range(60) for b in rng.sample(range(15), 6)]
    rows = [(f"u{u}", f"b{b}", rng.choice(stars[: 4 + u % 6])) for u, b in pairs]
    data_dir = write_tables(tmp_path, {"train_ratings": add_file_positions(rows)})
    matrix = RatingMatrix.from_rows(Site(spark, data_dir).ratings("train"))
    entries = matrix.entries.withColumn("business_no", col("business_no") + shift)
    actual_df = PearsonSimilarity().compute(replace(matrix, entries=entries))
    actual_df = actual_df.withColumns({column: col(column) - shift for column in "ab"})
    assert_same_rows(
        named(actual_df, matrix), run_sql(data_dir, ITEM_SIMILARITY).fetchall()
    )
