"""Split a corpus into size-balanced shards, keeping identical texts in the same shard."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from starcast.llm.corpus import deduplicate_by_id, texts
from starcast.llm.minimax import BoundaryIndex
from starcast.operators.frames import create_small_df
from starcast.operators.numbering import number_partitions
from starcast.storage.scratch import materialize

# Per-record overhead in bytes: a 64-bit length field.
RECORD_OVERHEAD = 8

# Length of the hex digest prefix that partitions the running totals into 4,096 equal ranges.
_RANGE_DIGITS = 3


def _compute_running_totals(records: DataFrame) -> tuple[DataFrame, int]:
    """Return cumulative bytes (`border`) and `rows` through each group, and the total bytes."""
    groups = records.groupBy("digest").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    prefix = substring(F.hex("digest"), 1, _RANGE_DIGITS)
    groups = materialize(groups.withColumn("range", prefix), "shard-groups")
    range_totals = sorted(
        groups.groupBy("range").agg(F.sum("size"), F.sum("n")).collect()
    )
    bytes_before = [0, *accumulate(size for _, size, _ in range_totals)]
    rows_before = [0, *accumulate(n for _, _, n in range_totals)]
    range_offsets = create_small_df(
        records.sparkSession,
        zip((range_key for range_key, _, _ in range_totals), bytes_before, rows_before),
        "range string, bytes_before bigint, rows_before bigint",
    )
    window = (
        Window.partitionBy("range")
        .orderBy("digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = groups.join(broadcast(range_offsets), "range").select(
        (col("bytes_before") + F.sum("size").over(window)).alias("border"),
        (col("rows_before") + F.sum("n").over(window)).alias("rows"),
    )
    # Sort by `border` so that boundary lookups can skip most row groups.
    return (
        materialize(running_totals.orderBy("border"), "shard-borders"),
        bytes_before[-1],
    )


def _find_shard_start_rows(records: DataFrame, n_shards: int) -> list[int]:
    """Return the starting row number of each non-empty shard."""
    running_totals, n_bytes = _compute_running_totals(records)
    boundaries = (
        BoundaryIndex(running_totals, n_bytes).minimax_cuts(n_shards) if n_bytes else []
    )
    end_rows = (
        running_totals.filter(col("border").isin(boundaries[:-1]))
        .select("rows")
        .collect()
    )
    return [0, *sorted(row_no for (row_no,) in end_rows)]


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Build a manifest with each document's `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Identical texts form a group that is never split across shards. Groups are sorted by SHA-256,
    which also randomizes the corpus order, and partitioned to minimize the largest shard.
    Trailing shards stay empty if fewer shards achieve the same maximum. Slots are consecutive
    from 0 and ordered by id within a group; large groups are numbered in parallel across tasks.

    Null text is treated as empty. An oversized text or group gets its own shard. Null and
    duplicate ids are handled as in `deduplicate_by_id`, extra columns are ignored, and empty
    input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    records = texts(deduplicate_by_id(docs)).select(
        "doc_id",
        (octet_length("text").cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32("text").alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    records = materialize(records, "shard-records")
    start_rows = lit(_find_shard_start_rows(records, n_shards)).cast("array<bigint>")
    shard = (
        F.size(F.filter(start_rows, lambda start_row: start_row <= col("row_no"))) - 1
    )
    sorted_records = records.orderBy("digest", "doc_id").drop("digest")
    return (
        number_partitions(sorted_records, "row_no", start=0)
        .withColumn("shard", shard)
        .withColumn("slot", col("row_no") - start_rows[col("shard")])
        .drop("row_no")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` to a new Parquet directory, partitioned by shard.

    Multiple tasks can write the same shard. Reading its files in name order gives slot order.
    """
    sharded = manifest.select("doc_id", "shard", "slot").join(
        texts(deduplicate_by_id(docs)), "doc_id"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
