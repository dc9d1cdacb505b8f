"""Tests for decontamination, comparing seeded alignment with brute-force all-pairs alignment."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from starcast.llm import bloom, queries
from starcast.llm.alignment import find_best_local_alignment, may_reach_score
from starcast.llm.decontamination import Decontaminator
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    random_text,
    read_rows,
    read_texts,
    create_stored_table,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_full_smith_waterman_matrix(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = matrix[i, j] + (2 if a == b else -1)
            matrix[i + 1, j + 1] = max(
                0, diagonal, matrix[i, j + 1] - 1, matrix[i + 1, j] - 1
            )
    actual = find_best_local_alignment(np.array(item), np.array(passage))
    assert actual == (matrix.max(), matrix.max(0).argmax())


@given(SEQUENCES, SEQUENCES)
def test_score_upper_bound_has_no_false_negatives(item, passage):
    item, passage = np.array(item), np.array(passage)
    assert may_reach_score(item, passage, find_best_local_alignment(item, passage)[0])


def test_query_matches_brute_force_alignment(spark, small_dir):
    def hash_words(text):
        return np.array([hash(word) for word in re.findall(r"[^\W_]+", text.lower())])

    items = [hash_words(row["text"]) for row in read_rows(small_dir, "benchmark")]
    actual = collect_by_id(queries.detect_benchmark_contamination(spark, small_dir))
    texts = read_texts(small_dir)
    assert actual.keys() == texts.keys() and any(
        row.contaminated for row in actual.values()
    )
    for doc_id, passage in zip(texts, map(hash_words, texts.values())):
        scores = [
            (find_best_local_alignment(item, passage)[0], len(item)) for item in items
        ]
        normalized_scores = [
            score / (2 * n) for score, n in scores if score >= max(16, min(n, 40))
        ]
        assert (actual[doc_id].n_items, actual[doc_id].score) == (
            len(normalized_scores),
            max(normalized_scores, default=0),
        )


@pytest.mark.parametrize("filter_bits", [bloom.MAX_BITS, 64])
def test_detects_edited_copies_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(bloom, "MAX_BITS", filter_bits)
    item = words(40, 0)
    verbatim = " ".join(item)
    items = [
        (7, verbatim),
        (3, verbatim),
        (4, None),
        (5, "hi there"),
        (None, "to be or not"),
    ]
    texts = [
        f"{random_text(100_000, 1)} {', '.join(item).upper()}",
        f"{random_text(50, 2)} {replace_words(item, range(3, 39, 5), 0)} {random_text(50, 3)}",
        " ".join(item[:10] + words(9, 4) + item[10:30] + item[34:]),
        " ".join(item[:20]),
        " ".join(item[21:]),
        " ".join(reversed(item)),
        "To be, or not?",
        *[None, "", "hi there", "to be or"],
    ]
    docs = documents(spark, [*enumerate(texts), (3, texts[3]), (None, verbatim)])
    actual = Decontaminator().matches(
        docs, create_stored_table(spark, items, ITEMS_SCHEMA)
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 3, 1.0, 100_040),
        (1, 3, 56 / 80, 90),
        (2, 3, 59 / 80, 45),
        (3, 3, 0.5, 20),
        (6, None, 1.0, 4),
    ]


def test_drops_widespread_contamination_and_ignores_common_prefix(spark):
    common_prefix = "which of the following is true"
    item = words(30, 0)
    items = [
        (0, f"{common_prefix} {' '.join(item)}"),
        (1, f"{common_prefix} {random_text(30, 1)}"),
    ]
    prefixes = [replace_words(item, {9, 19}, 0), common_prefix, ""]
    docs = documents(
        spark, [f"{prefixes[i % 3]} {random_text(20, 10 + i)}" for i in range(900)]
    )
    clean_df = Decontaminator().drop_contaminated(
        docs, create_stored_table(spark, items, ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns and set(collect_by_id(clean_df)) == {
        i for i in range(900) if i % 3
    }


def brute_force_alignments(item, texts):
    """Return `(doc_id, score, end)` of the item's best alignment with each text, without seeding."""
    hashed = [
        np.array([hash(word) for word in tokens])
        for tokens in [item, *map(str.split, texts)]
    ]
    return [
        (i, *find_best_local_alignment(hashed[0], text))
        for i, text in enumerate(hashed[1:])
    ]


@pytest.mark.parametrize("n_copies", [1, 3000])
def test_detects_copies_with_every_fourth_word_replaced(spark, n_copies):
    # Synthetic leaks. Alongside the verbatim copy, n-grams that survive the edits are most frequent.
    item, other_item = words(40, 0), words(40, 1)
    texts = [
        replace_words(tokens, range(2, 40, 4), i)
        for tokens in (item, other_item)
        for i in range(n_copies)
    ]
    texts += [" ".join(other_item), f"{' '.join(item[3:6])} {random_text(40, 2)}"]
    items = create_stored_table(
        spark, [(0, " ".join(item)), (1, " ".join(other_item))], ITEMS_SCHEMA
    )
    expected = [
        (doc_id, item_id, score / 80, end)
        for item_id, tokens in enumerate([item, other_item])
        for doc_id, score, end in brute_force_alignments(tokens, texts)
        if score >= 40
    ]
    actual = Decontaminator().matches(documents(spark, texts), items).collect()
    assert len(actual) == len(expected) == 2 * n_copies + 1
    assert sorted(actual) == expected


def test_detects_excerpts_from_anywhere_in_very_long_item(spark):
    item = words(50_001, 0)
    texts = list(map(" ".join, [item, item[-130:], item[777:905], item[9:99]]))
    actual = Decontaminator().matches(
        documents(spark, texts),
        create_stored_table(spark, [(1, texts[0])], ITEMS_SCHEMA),
    )
    expected = [(0, 1, 1), (1, 1, 130 / 256), (2, 1, 0.5), (3, 1, 90 / 256)]
    assert sorted(row[:3] for row in actual.collect()) == expected


@pytest.mark.parametrize("length", [59, 1000])
def test_detects_excerpts_meeting_twenty_word_threshold_for_any_item_length(
    spark, length
):
    # Synthetic leaks: three verbatim excerpts and an edited one, each embedded in random text.
    item = words(length, 0)
    excerpts = [
        *(" ".join(item[-n:]) for n in (19, 20, 29)),
        replace_words(item[9:37], {5, 11, 17, 23}, 0),
    ]
    texts = [
        f"{random_text(300, 1)} {excerpt} {random_text(300, 2)}" for excerpt in excerpts
    ]
    expected = [
        (doc_id, 0, score / (2 * min(length, 256)), end)
        for doc_id, score, end in brute_force_alignments(item, texts)
        if score >= 40
    ]
    items = create_stored_table(spark, [(0, " ".join(item))], ITEMS_SCHEMA)
    actual = sorted(Decontaminator().matches(documents(spark, texts), items).collect())
    assert [row.doc_id for row in actual] == [1, 2, 3]
    assert actual == expected


def test_empty_tables(spark):
    report_df = Decontaminator().report(
        documents(spark, ["a b c"]), create_stored_table(spark, [], ITEMS_SCHEMA)
    )
    assert list(map(tuple, report_df.collect())) == [(0, False, 0, None, 0)]
    items = create_stored_table(spark, [(0, "a b c")], ITEMS_SCHEMA)
    assert Decontaminator().report(documents(spark, []), items).isEmpty()


def test_row_size_is_bounded_when_document_contains_entire_benchmark(
    spark, monkeypatch
):
    """The copied items are concatenated, so every passage boundary falls within some of them."""
    items = create_stored_table(
        spark,
        [(i, random_text(20, i)) for i in range(400)],
        "item_id bigint, text string",
    )
    benchmark_text = " ".join(replace_words(words(20, i), {9}, i) for i in range(400))
    original_with_suspects = Decontaminator._with_suspects
    max_sizes = []

    def record_max_sizes(*args):
        candidates_df = original_with_suspects(*args)
        max_sizes.extend(
            candidates_df.agg(F.max(size("words")), F.max(size("suspects"))).first()
        )
        return candidates_df

    monkeypatch.setattr(Decontaminator, "_with_suspects", record_max_sizes)
    actual = Decontaminator(items_per_row=4).matches(
        documents(spark, [benchmark_text, benchmark_text]), items
    )
    expected = [
        (doc_id, i, 37 / 40, 20 * (i + 1)) for doc_id in (0, 1) for i in range(400)
    ]
    assert sorted(actual.collect()) == expected
    n_words, n_items = max_sizes
    assert n_words < 800 and n_items < 16
