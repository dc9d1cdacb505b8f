"""Tests for the corpus and hashing utilities shared by the operators."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, xxhash64

from starcast.llm.corpus import bounded_sample, deduplicate_by_id, texts, without
from starcast.llm.hashing import is_not_space, word_hashes
from tests.llm.support import documents


def test_deduplicates_documents_by_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(map(tuple, texts(deduplicated_df).collect())) == [(1, "b"), (2, "")]
    remaining_df = without(docs, lambda: docs.filter("doc_id = 2"))
    assert remaining_df.columns == docs.columns and [
        row.doc_id for row in remaining_df.collect()
    ] == [1]


def test_bounded_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(20_000)
    assert bounded_sample(df, 50, "id").collect() == df.orderBy(xxhash64("id")).take(50)
    assert bounded_sample(df.limit(7), 50, "id").count() == 7


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(X'61FF') AS text")
    )
    assert texts(docs).first().text == "a�"


@given(st.lists(st.text("abAB é,\n\0", max_size=12), min_size=1, max_size=5))
def test_hashes_are_equal_iff_words_are_equal(text_batch):
    for predicate, pattern in ((np.strings.isalnum, r"\w+"), (is_not_space, r"\S+")):
        offsets, hashes = word_hashes(text_batch, predicate)
        expected = [re.findall(pattern, text.lower()) for text in text_batch]
        assert np.diff(offsets).tolist() == list(map(len, expected))
        all_words = sum(expected, [])
        assert (
            len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))
        )
        assert (
            hashes[: offsets[1]].tolist()
            == word_hashes(text_batch[:1], predicate)[1].tolist()
        )


def test_each_han_character_is_a_word():
    assert word_hashes(["ab漢字cd e"])[0].tolist() == [0, 5]
