"""Tests for exact deduplication and content-defined chunking, including SQL parity."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import col

from starcast.llm import queries, queries_sql
from starcast.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    build_chunk_recipes,
    content_defined_chunks,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.support import collect_by_id, documents, random_text
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
    expected = connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS)
    actual = queries.find_exact_duplicate_groups(spark, medium_dir)
    assert actual.columns == expected.columns
    assert_same_rows(collect_rows(actual), expected.fetchall())


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_edge_case_rows_despite_fingerprint_collisions(spark, fingerprint_bits):
    long_text = random_text(100_000, 0)
    rows = [
        *enumerate([None, "", " \t\r\n\x0b\x0c", "a b", "ab ", "a\xa0b", "A b"]),
        *enumerate(
            [long_text, long_text.replace(" ", "\n\n"), long_text + ".", "😀 é", "😀é"],
            10,
        ),
        (3, "a b"),
        (None, "a b"),
    ]
    actual = collect_by_id(exact_duplicates(documents(spark, rows), fingerprint_bits))
    expected_keep_ids = {
        0: 2,
        1: 2,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
        6: 6,
        10: 11,
        11: 11,
        12: 12,
        13: 13,
        14: 13,
    }
    assert {i: row.keep_id for i, row in actual.items()} == expected_keep_ids
    assert [actual[i].group_size for i in (0, 3, 5, 10)] == [3, 2, 1, 2]
    assert actual[0].text_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("first_letter", ["a", "а", "一"])
def test_insertion_changes_only_adjacent_chunks(spark, first_letter):
    letters = random_text(10_000, 1).replace(" ", "")
    text = "".join(
        chr(ord(letter) - ord("a") + ord(first_letter)) for letter in letters
    )
    docs = documents(spark, [text, "x" + text]).orderBy("doc_id")
    (old_chunks,), (new_chunks,) = docs.select(
        content_defined_chunks(col("text"))
    ).collect()
    assert "".join(old_chunks).encode("latin-1") == text.encode()
    assert max(map(len, old_chunks)) <= MAX_CHUNK_BYTES
    assert len(set(new_chunks) - set(old_chunks)) <= 3 < len(old_chunks) / 10


def test_text_is_hashed_once_not_per_chunk(spark):
    plan = get_executed_plan(build_chunk_recipes(documents(spark, ["a"])))
    after_explode, _, before_explode = plan.partition("Generate")
    assert "sha2(" in before_explode and "sha2(" not in after_explode


def test_drop_duplicates_preserves_columns_and_handles_empty_table(spark):
    docs = documents(spark, ["a", "a ", "b"])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        collect_by_id(deduplicated_df)
    ) == {1, 2}
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
