"""Tests for language identification on held-out data and against a reference naive Bayes."""

import math
import re
from collections import Counter

import pytest

from starcast.errors import BadInputError
from starcast.llm import queries
from starcast.llm.language_id import NaiveBayesLanguageClassifier
from tests.llm.support import collect_by_id, documents, read_rows, create_stored_table

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING = [
    (0, "the cat, the hat", "en"),
    (0, "the cat, the hat", "en"),
    (None, "Der Hut über 3 Katzen", "de"),
    (2, None, "de"),
    (3, "unlabelled", None),
    (4, "then " * 30_000, "en"),
]


def grams(text):
    letters = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
    )
    return [
        letters[i : i + n] for n in range(1, 5) for i in range(len(letters) - n + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    actual = collect_by_id(queries.detect_document_languages(spark, medium_dir))
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir)}
    is_correct = [
        row.lang_pred == labels[i] for i, row in actual.items() if row.held_out
    ]
    assert (
        actual.keys() == labels.keys() and 0.15 < len(is_correct) / len(labels) < 0.25
    )
    assert sum(is_correct) / len(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_posteriors_match_unhashed_reference(spark):
    classifier = NaiveBayesLanguageClassifier(hash_bits=20)
    counts = {"de": Counter(), "en": Counter()}
    for _, text, lang in TRAINING:
        counts.get(lang, Counter()).update(grams(text))

    def joint_likelihood(text, lang, prior):
        total = counts[lang].total() + classifier.smoothing * (2**20 + 1)
        seen = [
            gram for gram in grams(text) if gram in counts["de"] or gram in counts["en"]
        ]
        return prior * math.prod(
            (counts[lang][gram] + classifier.smoothing) / total for gram in seen
        )

    texts = ["Katz", "HUT!", "ü", "z a", "der über"]
    actual = collect_by_id(
        classifier.fit(create_stored_table(spark, TRAINING, SCHEMA)).predict(
            documents(spark, texts)
        )
    )
    for doc_id, text in enumerate(texts):
        de = joint_likelihood(text, "de", 2)
        en = joint_likelihood(text, "en", 3)
        assert actual[doc_id].lang_pred == ("de" if de > en else "en")
        assert actual[doc_id].score == pytest.approx(max(de, en) / (de + en), abs=1e-4)


def test_handles_edge_cases_and_ties(spark):
    tied_df = create_stored_table(spark, [(0, "same", "b"), (1, "same", "a")], SCHEMA)
    model = NaiveBayesLanguageClassifier().fit(tied_df)
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ! ½"),
        (3, "1 " * 400_000 + "same"),
        (None, "x"),
    ]
    rows.append(rows[0])
    actual = Counter(map(tuple, model.predict(documents(spark, rows)).collect()))
    undetermined = [(i, "und", 0) for i in (0, 0, 1, 2)]
    assert actual == Counter([*undetermined, (3, "a", 0.5), (None, "a", 0.5)])
    assert model.predict(documents(spark, [])).isEmpty()
    with pytest.raises(BadInputError):
        NaiveBayesLanguageClassifier(max_languages=1).fit(tied_df)


def test_empty_training_set_predicts_undetermined(spark):
    model = NaiveBayesLanguageClassifier().fit(create_stored_table(spark, [], SCHEMA))
    assert tuple(model.predict(documents(spark, ["text"])).first()) == (0, "und", 0)
