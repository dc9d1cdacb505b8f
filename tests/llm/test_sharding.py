"""Tests for shard assignment against brute-force optimal partitioning."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest

from starcast.llm import queries
from starcast.llm.minimax import BoundaryIndex
from starcast.llm.sharding import assign_shards, write_shards
from starcast.operators.frames import create_small_df
from tests.llm.support import collect_by_id, documents, random_text, read_texts


def brute_force_min_max_size(sizes, n_parts):
    """Return the minimum size of the largest partition over all contiguous splits."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_max_size(end, parts):
        if parts == 1:
            return prefix_sums[end]
        return min(
            max(min_max_size(cut, parts - 1), prefix_sums[end] - prefix_sums[cut])
            for cut in range(end + 1)
        )

    return min_max_size(len(sizes), n_parts)


@pytest.mark.parametrize(
    ("sizes", "n_parts"),
    [
        (random.Random(0).choices(range(1, 500), k=150), 5),
        ([1] * 60, 7),
        ([3] * 20 + [900] + [3] * 20, 5),
        ([7, 2], 4),
        ([7, 2], 1),
    ],
)
def test_minimax_cuts_from_coarse_index_are_optimal(spark, sizes, n_parts):
    boundaries = list(accumulate(sizes))
    boundaries_df = create_small_df(spark, zip(boundaries), "border bigint").coalesce(1)
    cuts = BoundaryIndex(boundaries_df, boundaries[-1], fan_out=8).minimax_cuts(n_parts)
    partition_sizes = [end - start for start, end in pairwise([0, *cuts])]
    assert (
        set(cuts) <= set(boundaries)
        and cuts[-1] == boundaries[-1]
        and len(cuts) <= n_parts
    )
    assert max(partition_sizes) == brute_force_min_max_size(sizes, n_parts)
    if 900 in sizes:
        assert partition_sizes == [30, 30, 900, 30, 30]


def test_query_balances_shards_optimally_without_splitting_groups(spark, small_dir):
    texts = read_texts(small_dir)
    actual = collect_by_id(queries.build_shard_manifest(spark, small_dir))
    assert actual.keys() == texts.keys()
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sorted(actual.values(), key=lambda row: (row.shard, row.slot)):
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert (row.law, row.grown_shard) == ("bytes", None)
        group_sizes[data] += row.size
        shard_sizes[row.shard] += row.size
        shards_by_group[data].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) <= set(range(24)) and all(
        len(shards) == 1 for shards in shards_by_group.values()
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == brute_force_min_max_size(
        list(group_sizes.values()), 24
    )


def test_writes_edge_cases_and_large_group_in_slot_order(spark, tmp_path):
    texts = [
        None,
        "",
        random_text(50_000, 0),
        *["same"] * 300,
        *(random_text(5, i) for i in range(1, 60)),
    ]
    docs = documents(spark, [*enumerate(texts), (0, None), (None, "no id")])
    manifest = assign_shards(docs, 8)
    actual = collect_by_id(manifest)
    assert len(actual) == len(texts) and actual[0][1:4] == actual[1][1:4] == (
        8,
        0,
        actual[0].shard,
    )
    docs_per_shard = Counter(row.shard for row in actual.values())
    assert (docs_per_shard[actual[2].shard], docs_per_shard[actual[3].shard]) == (
        1,
        300,
    )
    assert [actual[i].slot for i in range(3, 303)] == list(range(300))
    write_shards(docs, manifest, str(tmp_path / "out"))
    for shard, n_docs in docs_per_shard.items():
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(n_docs))
        assert all(row["text"] == (texts[row["doc_id"]] or "") for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
