"""Aggregation of per-partition NumPy vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

_SCHEMA = "part bigint, vector binary"


def to_matrix(columns: list[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _serialize_vector(partition_id: int, vector: np.ndarray) -> pa.Table:
    return pa.table({"part": [partition_id], "vector": [vector.tobytes()]})


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray],
    n_partitions: int,
    fan_in: int = 64,
    add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Summarize each partition's row batches as a vector of doubles and reduce them with `add`.

    Uses a tree reduction, so each task reads at most `fan_in` vectors and the driver collects at
    most that many. Vectors are added in partition order to keep the sum deterministic.
    """

    def reduce_in_order(partials: pa.Table) -> np.ndarray:
        return reduce(
            add, map(np.frombuffer, partials.sort_by("part")["vector"].to_pylist())
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = summarize(to_matrix(batch.columns) for batch in batches)
        yield from _serialize_vector(
            TaskContext.get().partitionId(), vector
        ).to_batches()

    vectors_df = df.mapInArrow(summarize_partition, _SCHEMA)
    while n_partitions > fan_in:
        groups = vectors_df.groupBy(floor(col("part") / fan_in).alias("group"))
        vectors_df = groups.applyInArrow(
            lambda key, group: _serialize_vector(
                key[0].as_py(), reduce_in_order(group)
            ),
            _SCHEMA,
        )
        n_partitions = -(-n_partitions // fan_in)
    collected = vectors_df.toArrow()
    # Spark runs no tasks after an empty shuffle, so there may be no vectors to reduce.
    return reduce_in_order(collected) if len(collected) else summarize(iter([]))
