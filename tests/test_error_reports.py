"""Tests that error reports shuffle and write only the validation ID columns they output."""

import random

import pytest

from starcast.plans import collaborative
from tests.support import (
    measure_shuffle_and_output_bytes,
    add_file_positions,
    write_tables,
)

N_PAIRS, ID_BYTES = 200, 5000


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (collaborative.item_cf_parameter_sweep, "user_id"),
        (collaborative.error_by_user_history, "business_id"),
        (collaborative.worst_predicted_businesses, "user_id"),
        (collaborative.prediction_error_bands, "business_id"),
    ],
)
def test_report_prunes_unused_id_column(spark, tmp_path, query, unused):
    rng = random.Random(7)
    train = [(f"u{u}", f"b{b}", float(u)) for u in range(4) for b in range(3)]
    long_ids = (rng.randbytes(ID_BYTES).hex() for _ in range(N_PAIRS))
    val = [
        (long_id, "b1", 3.0) if unused == "user_id" else ("u1", long_id, 3.0)
        for long_id in long_ids
    ]
    tables = {
        "train_ratings": add_file_positions(train),
        "val_ratings": add_file_positions(val),
    }
    # Write one file per core so that the scan itself needs no shuffle.
    data_dir = write_tables(tmp_path, tables, spark.sparkContext.defaultParallelism)
    assert (
        measure_shuffle_and_output_bytes(spark, lambda: query(spark, data_dir))
        < N_PAIRS * ID_BYTES / 2
    )
