"""Tests for PII detection against reference regexes and on sentences not seen in training.

All addresses, numbers and credentials in this module are synthetic.
"""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.llm import queries
from starcast.llm.boosting import (
    fit_calibration,
    fit_boosted_trees,
    threshold_for_precision,
)
from starcast.llm.logistic import sigmoid
from starcast.llm.pii import PiiDetectorTrainer, redact
from starcast.llm.pii_candidates import CANDIDATE_GENERATORS, find_candidate_spans
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.operators.frames import create_small_df
from tests.llm.support import collect_by_id, documents, random_text, read_texts
from tests.support import get_executed_plan


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetectorTrainer().fit(generate_synthetic_examples(spark))


def test_query_includes_all_reference_spans(spark, medium_dir):
    actual = collect_by_id(queries.summarise_pii(spark, medium_dir))
    texts = read_texts(medium_dir)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, spans = actual[doc_id], find_reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        assert row.n_added == row.spans.count(":") / 2 - len(spans)
        assert row.spans.count("secret") == len(
            re.findall('password=|token = "|AKIA', text)
        )
        assert row.spans.count("phone") == text.count("+1 (")
        assert row.spans.count("card") == sum(
            map(is_card, re.findall(r"\b\d{16}\b", text))
        )
        assert not re.search("spelled|national|iban|hex", row.spans)


def test_rule_based_spans_match_reference_on_random_strings(spark, detector):
    fragments = [*"a.@-+ (é😀_1", "b.c", "@x.y", "255.", "0001.", "256.", "+49 301"]
    fragments.append("4111 1111 1111 1111")
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(2000)
    ]
    spans_df = detector.find_spans(documents(spark, texts)).where("certain")
    expected = {
        (i, *span)
        for i, text in enumerate(texts)
        for span in find_reference_spans(text)
    }
    assert {kind for _, kind, _, _ in expected} == set(REFERENCE_RULES)
    assert sorted(row[:4] for row in spans_df.collect()) == sorted(expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(spans_df))


def test_prefilter_hints_do_not_drop_candidates(spark, monkeypatch):
    at_variants = [" at ", " AT ", "[at]", " (at) ", "(AT] ", " [AT]"]
    dot_variants = [".", " dot ", " DOT ", "[dot]", " (DOT) "]
    spelled_emails = [
        f"jane.doe{at}example{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    others = [
        "a@b.example",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "000-12-3456",
    ]
    others += [
        "DE00 1234 5678 9012 3456 78",
        "fe:ab::cd",
        "madeUpSecretWord",
        "stay at home. Or",
    ]
    docs = documents(spark, spelled_emails + others)
    with_hints = sorted(find_candidate_spans(docs).collect())
    for kind, generator in CANDIDATE_GENERATORS.items():
        monkeypatch.setitem(CANDIDATE_GENERATORS, kind, replace(generator, hint=""))
    assert sum(row.kind == "spelled_email" for row in with_hints) == len(spelled_emails)
    assert {row.kind for row in with_hints} == set(CANDIDATE_GENERATORS)
    assert with_hints == sorted(find_candidate_spans(docs).collect())


def test_redacts_ambiguous_spans_by_format_and_context(spark, detector):
    pii_cases = {
        "😀 Call 2025550143 now": "😀 Call [LOOSE_PHONE] now",
        "Reach us on (202) 555-0143.": "Reach us on [LOOSE_PHONE].",
        "My SSN is 000-12-3456, ok": "My SSN is [NATIONAL_ID], ok",
        "pat [at] example [dot] org wrote": "[SPELLED_EMAIL] wrote",
        "use password=9f8d3be313175c3ae3 here": "use password=[SECRET] here",
        "IBAN: DE00 1234 5678 9012 3456 78.": "IBAN: [IBAN].",
        "from 2001:db8:85a3::8a2e:370:7334 came": "from [HEX_ADDRESS] came",
        "é +1 (202) 555-0143 or a@b.example": "é [PHONE] or [EMAIL]",
        "or +1 (202) 555-0143 4111111111111111 and": "or [LOOSE_PHONE] [LOOSE_CARD] and",
        "root@10.0.0.1 x": "[EMAIL][IP] x",
    }
    non_pii = [
        "Order 2025550143 shipped",
        "on 2021-03-14 at 12:30:05",
        "from 1914-1918 on",
    ]
    non_pii += [
        "commit 9f8d3be313175c3ae3 fixes it",
        "an INTERNATIONALIZATION effort",
        "v. 2.0",
    ]
    docs = documents(spark, [*pii_cases, *non_pii])
    actual = collect_by_id(redact(docs, detector.find_spans(docs)))
    assert [actual[i].text for i in sorted(actual)] == [*pii_cases.values(), *non_pii]


def test_word_at_is_redacted_in_emails_but_not_in_prose(spark, detector):
    pii_cases = {
        "so jane.doe at example.com wrote": "so [SPELLED_EMAIL] wrote",
        "so jane AT example.org wrote": "so [SPELLED_EMAIL] wrote",
        "write to jane at example.com now": "write to [SPELLED_EMAIL] now",
    }
    non_pii = [
        "we meet at 10.30 today",
        "priced at 3.50 each",
        "look at index.html now",
    ]
    non_pii += ["it is available at example.com today"]
    docs = documents(spark, [*pii_cases, *non_pii])
    actual = collect_by_id(redact(docs, detector.find_spans(docs)))
    assert [actual[i].text for i in sorted(actual)] == [*pii_cases.values(), *non_pii]


def test_handles_edge_cases(spark, detector):
    runs = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1." * 3 + "9" * 50,
        "x@" + "a." * 50_000 + "a",
    ]
    texts = [
        None,
        "",
        *runs,
        f"{random_text(100_000, 0)} a@b.example",
        "a@b.cd " * 5000,
    ]
    docs = documents(spark, [*enumerate(texts), (7, texts[7]), (None, "a@b.cd")])
    counts = dict(
        detector.find_spans(docs).where("certain").groupBy("doc_id").count().collect()
    )
    assert counts == {5: 1, 6: 1, 7: 5000}
    empty_df = documents(spark, [])
    assert redact(empty_df, detector.find_spans(empty_df)).isEmpty()


def test_boosted_trees_in_sql_match_numpy_and_are_calibrated(spark):
    rng = np.random.default_rng(0)
    x = rng.random((6000, 3))
    probabilities = np.where((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3), 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    model = fit_boosted_trees(x[:4000], labels[:4000], n_trees=15, depth=3, step=0.3)
    margins = model.margins(x[4000:])
    features_df = create_small_df(spark, zip(x[4000:].tolist()), "x array<double>")
    sql_margins = [
        margin for (margin,) in features_df.select(model.margin(col("x"))).collect()
    ]
    assert sql_margins == pytest.approx(margins)
    slope, intercept = fit_calibration(margins, labels[4000:])
    assert (
        np.abs(sigmoid(slope * margins + intercept) - probabilities[4000:]).mean()
        < 0.06
    )


def test_threshold_accepts_low_confidence_spans_only_within_precision_target():
    probabilities = np.array([1.0] * 8 + [0.7, 0.4, 0.1])
    assert 0.4 < threshold_for_precision(probabilities, 0.95, 0.3) < 0.7
    assert threshold_for_precision(probabilities, 0.9, 0.3) == 0.3
    assert threshold_for_precision(probabilities[8:], 0.95, 0.3) == 0.95
