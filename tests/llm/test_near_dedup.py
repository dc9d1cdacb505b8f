"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.components import connected_components
from starcast.llm.near_dedup import NearDedup
from starcast.llm.shingles import Shingles
from starcast.session import settings
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    random_text,
    read_texts,
    create_stored_table,
    words,
)


def weights(text, n=5):
    tokens = (text or "").lower().split()
    counts = Counter(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(a, b):
    pair_counts = Counter((a.get(shingle, 0), b.get(shingle, 0)) for shingle in a | b)
    return sum(
        n / sum(m * max(u / x, v / y) for (u, v), m in pair_counts.items())
        for (x, y), n in pair_counts.items()
        if x and y
    )


def smallest_reachable(ids, edges):
    components = {i: i for i in ids}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = {i: low if c == high else c for i, c in components.items()}
    return components


def brute_force_clusters(texts):
    vectors = {i: weights(text) for i, text in texts.items()}
    candidates = (
        (a, b)
        for a, b in combinations(vectors, 2)
        if vectors[a].keys() & vectors[b].keys()
    )
    edges = (
        (a, b)
        for a, b in candidates
        if probability_jaccard(vectors[a], vectors[b]) >= 0.8 - 1e-9
    )
    return smallest_reachable(vectors, edges)


def collect_class_ids(df):
    rows_by_id = collect_by_id(df)
    assert all(row.kept == (row.class_id == i) for i, row in rows_by_id.items())
    return {i: row.class_id for i, row in rows_by_id.items()}


@given(st.lists(st.text("abc ", max_size=40), min_size=2, max_size=2))
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingles = Shingles.of(texts, 1)
    expected = probability_jaccard(weights(texts[0], 1), weights(texts[1], 1))
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.similarity_bounds()[0, 1] >= expected - 1e-9


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 50 + "b c", "a b " + "c " * 50],
        [random_text(5000, 0), replace_words(words(5000, 0), range(900), 1)],
    ],
)
def test_signature_match_rate_approximates_similarity(texts):
    shingles = Shingles.of(texts, 1)
    sig_a, sig_b = shingles.signatures(4096)
    assert (sig_a == sig_b).mean() == pytest.approx(
        shingles.similarity(0, 1), abs=0.025
    )
    assert (Shingles.of(texts[1:], 1).signatures(4096) == sig_b).all()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, i) for i in range(100, 400)),
        (500, 500),
        (7, path[0]),
    ]
    expected = smallest_reachable({i for edge in edges for i in edge}, edges)
    actual = dict(
        connected_components(
            create_stored_table(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == {i: min_id for i, min_id in expected.items() if i != min_id}


def test_query_matches_brute_force(spark, small_dir):
    actual = collect_class_ids(queries.find_near_duplicate_clusters(spark, small_dir))
    assert actual == brute_force_clusters(read_texts(small_dir))


def test_large_buckets_match_brute_force(spark):
    """Use chains of edited copies, many of which match each other but no pivot."""
    rng = random.Random(0)
    texts = [random_text(120, 0)]
    for seed in range(200):
        parent = rng.choice(texts[: 1 + seed // 3]).split()
        texts.append(
            replace_words(parent, rng.sample(range(120), rng.randint(1, 4)), seed)
        )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < 150
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_class_ids(
            NearDedup(block_bytes=20_000).classes(documents(spark, texts))
        )
    assert actual == expected


def test_large_clusters_and_shared_boilerplate_skip_tile_comparison(spark, monkeypatch):
    def assert_batches_empty(self, batches):
        assert not sum(map(len, batches)), "a tile was compared"
        yield from ()

    monkeypatch.setattr(NearDedup, "_connect", assert_batches_empty)
    copies = [replace_words(words(200, 0), {i % 200}, i) for i in range(1500)]
    templated = [f"{random_text(80, 1)} {random_text(25, 10 + i)}" for i in range(1500)]
    actual = collect_class_ids(
        NearDedup(block_bytes=4000).classes(documents(spark, copies + templated))
    )
    assert actual == {i: i if i >= 1500 else 0 for i in range(3000)}


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    long_words = words(100_000, 0)
    short_words = words(14, 1)
    texts = [None, "", " \n", "one two", "ONE  two", "two one"]
    texts += [" ".join(long_words), replace_words(long_words, {5}, 0)]
    texts += [
        " ".join(short_words),
        " ".join(short_words[:12]),
        " ".join(short_words[3:]),
    ]
    texts += ["spam " * 900 + random_text(20, seed) for seed in (2, 3)]
    docs = documents(spark, [*enumerate(texts), (3, "one two"), (None, "no id")])
    deduped_df = NearDedup().drop_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_by_id(deduped_df)) == {
        0,
        3,
        5,
        6,
        8,
        10,
        11,
        12,
    }


def test_empty_input_returns_no_rows(spark):
    assert NearDedup().classes(documents(spark, [])).isEmpty()
