"""Tests that a hot key with a third of the rows is split without Spark's own skew handling."""

import pytest
from pyspark.sql.functions import col, expr, lit, when

from starcast.llm.decontamination import Decontaminator
from starcast.llm.exact_dedup import exact_duplicates
from starcast.llm.near_dedup import NearDedup
from starcast.llm.sharding import assign_shards
from starcast.llm.substring_dedup import SubstringDedup
from starcast.llm.tool_calls import format_chats
from starcast.operators.salting import salted_lookup
from starcast.session import settings
from tests.llm.support import (
    documents,
    replace_words,
    random_text,
    create_stored_table,
    words,
)
from tests.support import assert_same_rows, collect_rows, run_with_stage_metrics

N_DOCUMENTS = 3000
NO_SKEW_MITIGATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def find_leaks(docs):
    benchmark_df = create_stored_table(
        docs.sparkSession, [(0, random_text(20, "near"))], "item_id bigint, text string"
    )
    return Decontaminator().report(docs, benchmark_df)


def format_one_busy_chat(docs):
    """Format synthetic tool results, a third of which share one conversation and call ID."""
    is_hot = col("doc_id") % 3 == 0
    messages = docs.select(
        when(is_hot, 0).otherwise(col("doc_id")).alias("conv_id"),
        col("doc_id").alias("turn"),
        lit("tool").alias("role"),
        "text",
        expr("array(struct('a' AS id, 'go' AS name, '{}' AS arguments)) AS tool_calls"),
        lit("a").alias("tool_call_id"),
    )
    tools = create_stored_table(
        docs.sparkSession, [("go", "{}")], "name string, parameters string"
    )
    return format_chats(messages, tools)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus of equal parts exact duplicates, near duplicates and unique documents."""
    text_generators = (
        lambda i: random_text(60, "exact"),
        lambda i: replace_words(words(60, "near"), {59}, i),
        lambda i: random_text(60, i),
    )
    return documents(spark, [text_generators[i % 3](i) for i in range(N_DOCUMENTS)])


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(exact_duplicates, id="exact"),
        pytest.param(NearDedup().classes, id="near"),
        pytest.param(SubstringDedup(block_bytes=8000).remove_repeats, id="substrings"),
        pytest.param(lambda docs: assign_shards(docs, 8), id="shards"),
        pytest.param(find_leaks, id="leaks"),
        pytest.param(format_one_busy_chat, id="chats"),
    ],
)
def test_splits_hot_keys_without_changing_results(spark, docs, monkeypatch, operator):
    expected = collect_rows(operator(docs))
    actual = []
    monkeypatch.setitem(salted_lookup.__kwdefaults__, "rows_per_salt", 20)
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        stages = run_with_stage_metrics(
            spark, lambda: actual.extend(collect_rows(operator(docs)))
        )
    assert_same_rows(actual, expected)
    reads_by_stage = ([rows_read for rows_read, _ in tasks] for tasks in stages)
    assert (
        max(
            max(reads) / sum(reads)
            for reads in reads_by_stage
            if sum(reads) >= N_DOCUMENTS / 4
        )
        < 0.25
    )
