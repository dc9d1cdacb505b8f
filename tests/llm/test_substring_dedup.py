"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import queries, substring_dedup, suffix_array
from starcast.llm.anchors import find_anchored_runs
from starcast.llm.substring_dedup import SubstringDedup
from tests.llm.support import collect_by_id, documents, random_text, read_texts


def brute_force_dedup(texts, length):
    """Return each text's removed spans and remaining bytes, using a set of all sliding windows."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result[doc_id] = [match.span() for match in re.finditer(b"x+", mask)], remaining
    return result


def collect_dedup_results(dedup, docs):
    rows_by_id = collect_by_id(dedup.remove_repeats(docs))
    return {
        i: (list(map(tuple, row.removed)), bytes(row.kept))
        for i, row in rows_by_id.items()
    }


@given(
    st.lists(st.sampled_from([b"a", b"ab" * 9, b"\0", b"\xff" * 11]), max_size=30),
    st.integers(1, 600),
)
def test_suffixes_are_sorted_to_requested_depth(chunks, depth):
    data = b"".join(chunks)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "WAVE_SUFFIXES", 8)
        order = suffix_array.build_suffix_array(
            np.frombuffer(data, np.uint8), depth
        ).tolist()
    assert sorted(order) == list(range(len(data)))
    assert [data[i : i + depth] for i in order] == sorted(
        data[i : i + depth] for i in order
    )


@given(
    st.lists(st.sampled_from([b"a", b"b", b"abc" * 5, b"ab" * 70]), max_size=12),
    st.integers(1, 9),
)
def test_runs_cover_all_windows_and_unique_aperiodic_runs_have_no_duplicates(
    chunks, anchor_bytes
):
    data = b"".join(chunks).ljust(9)
    runs = find_anchored_runs(
        np.array([0, len(data)]), np.frombuffer(data, np.uint8), 9, anchor_bytes
    )
    windows = [data[i : i + 9] for i in range(len(data) - 8)]
    assert [0, *runs.ends] == [*runs.starts, len(windows)]
    assert len(set(zip(windows, runs.anchors.repeat(runs.ends - runs.starts)))) == len(
        set(windows)
    )
    for _, start, end, anchor, periodic in zip(*runs):
        if not periodic and (runs.anchors == anchor).sum() == 1:
            assert all(windows.count(window) == 1 for window in windows[start:end])


def test_query_matches_brute_force(spark, medium_dir):
    texts = read_texts(medium_dir)
    actual = collect_by_id(queries.find_repeated_substrings(spark, medium_dir))
    assert actual.keys() == texts.keys()
    for doc_id, (spans, remaining) in brute_force_dedup(texts, 100).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            digest,
        )


def test_edge_cases_match_brute_force(spark):
    shared = random_text(40, 0)[:100]
    long_text = random_text(60_000, 1)
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            shared[:60],
            shared[60:],
            shared[:99],
            shared,
            shared,
        ],
        *[
            "z" * 5000,
            "z" * 100,
            "y" * 101,
            "ab" * 60,
            "é😀\0" * 70,
            random_text(5, 2) * 5,
        ],
        *[
            long_text,
            f"{random_text(30, 3)}{long_text[131_000:131_200]}{random_text(30, 4)}",
            random_text(30, 5) * 2,
        ],
    ]
    docs = documents(spark, [*enumerate(texts), (8, shared), (None, shared)])
    assert collect_dedup_results(SubstringDedup(), docs) == brute_force_dedup(
        dict(enumerate(texts)), 100
    )


def test_splits_frequent_phrase_across_blocks_without_changing_results(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = substring_dedup.first_occurrences

    def first_occurrences_with_size_check(data, starts, length):
        assert len(data) < 20_000
        return original(data, starts, length)

    monkeypatch.setattr(
        substring_dedup, "first_occurrences", first_occurrences_with_size_check
    )
    affixes = ["".join(rng.choices("ab", k=14)) for _ in range(3000)]
    texts = [
        f"{left} common phrase {right}"
        for left, right in zip(affixes, reversed(affixes))
    ]
    dedup = SubstringDedup(min_bytes=24, anchor_bytes=8, block_bytes=2000)
    assert collect_dedup_results(dedup, documents(spark, texts)) == brute_force_dedup(
        dict(enumerate(texts)), 24
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(SubstringDedup(), documents(spark, [])) == {}
