"""Tests for the toxicity classifier chain on held-out labels and edge cases."""

import random

import numpy as np
from pyspark.sql.functions import col

from starcast.llm import queries
from starcast.llm.corpus import read_corpus
from starcast.llm.logistic import Features, fit_logistic
from starcast.llm.toxicity import ClassifierChain
from tests.llm.support import (
    collect_by_id,
    documents,
    read_rows,
    create_stored_table,
    words,
)

LABELS = "doc_id bigint, insult int, threat int, toxic int"


def make_benign_text(seed, n_words=30):
    return " ".join(random.Random(seed).choices(words(200, 0), k=n_words))


def test_predicts_held_out_labels(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    labels = read_corpus(spark, medium_dir, "labels")
    model = ClassifierChain().fit(
        docs, labels.filter(col("doc_id") % 3 != 0), ["toxic"]
    )
    actual = collect_by_id(model.score(docs))
    held_out = [
        row for row in read_rows(medium_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    is_correct = [
        (actual[row["doc_id"]].probability.toxic >= 0.5) == row["toxic"]
        for row in held_out
    ]
    assert np.mean(is_correct) > 0.95 > 1 - np.mean([row["toxic"] for row in held_out])


def test_query_scores_every_document(spark, small_dir):
    actual = collect_by_id(queries.score_toxicity(spark, small_dir))
    assert len(actual) == len(read_rows(small_dir))
    assert all(
        row.toxic == (row.p_toxic >= 0.5) and 0 <= row.p_junk <= 1
        for row in actual.values()
    )


def fit_synthetic_chain(spark, is_toxic):
    """Fit a chain on synthetic texts, using "grunk" as an insult and "zarb" as a threat."""
    flags = [(i % 5 == 0, i % 7 == 0) for i in range(600)]
    texts = [
        make_benign_text(i) + " grunk" * a + " zarb" * b
        for i, (a, b) in enumerate(flags)
    ]
    labels = [
        (i, int(a), int(b), int(is_toxic(a, b))) for i, (a, b) in enumerate(flags)
    ]
    labels += [(5, 0, 0, 0), (600, None, None, 0), (None, 1, 1, 1), (9999, 1, 1, 1)]
    training_data = documents(spark, [*texts, None]), create_stored_table(
        spark, labels, LABELS
    )
    return ClassifierChain(max_examples=500).fit(
        *training_data, ["insult", "threat", "toxic"]
    )


def test_later_category_uses_earlier_predictions(spark):
    """Marker features only add positive evidence, so learning "not threat" requires chaining."""
    model = fit_synthetic_chain(spark, lambda insult, threat: insult and not threat)
    texts = [
        f"{make_benign_text(1)} {suffix}"
        for suffix in ("", "grunk", "zarb", "grunk zarb")
    ]
    actual = collect_by_id(model.score(documents(spark, texts)))
    expected = [(0, 0, 0), (1, 0, 1), (0, 1, 0), (1, 1, 0)]
    assert np.allclose([actual[i].probability for i in range(4)], expected, atol=0.1)


def test_scores_edge_case_rows(spark):
    model = fit_synthetic_chain(spark, lambda insult, threat: insult or threat)
    rows = [
        (0, None),
        (1, ""),
        (2, make_benign_text(0, 200_000)),
        (3, make_benign_text(0, 200_000) + " ZARB!"),
    ]
    rows += [
        (4, f"grunk {make_benign_text(1)}"),
        (None, make_benign_text(2)),
        (0, None),
    ]
    docs = documents(spark, rows)
    filtered_df = model.drop_rejected(docs, "toxic")
    assert filtered_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == [
        "0",
        "0",
        "1",
        "2",
        "None",
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_out_of_fold_probabilities_do_not_leak_labels():
    """Each example has a unique marker feature, so a fit on all examples memorises the labels."""
    n, labels = 80, np.arange(80) % 2.0
    features = Features(np.zeros((n, 1)), np.arange(n), np.arange(n))
    penalties = np.full(n, 0.01)
    assert (
        np.abs(
            fit_logistic(features, labels, penalties).predict(features) - labels
        ).max()
        < 0.1
    )
    oof_probs = ClassifierChain()._out_of_fold(
        features, labels, np.arange(n) // 20, penalties
    )
    assert np.allclose(oof_probs[::2], oof_probs[1::2])


def test_empty_training_labels_reject_no_documents(spark):
    docs = documents(spark, ["any text"])
    model = ClassifierChain().fit(
        docs, create_stored_table(spark, [], LABELS), ["insult", "toxic"]
    )
    assert model.drop_rejected(docs, "toxic").count() == 1
