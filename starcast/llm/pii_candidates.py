"""Candidate span generation and feature extraction for PII detection.

Each generator scans the full text independently, so spans of different kinds may overlap.
The patterns avoid excessive backtracking and never recurse, regardless of text or token length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from starcast.llm.expressions import let, or_empty

CONTEXT_CHARACTERS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    # An octet that overflows an int casts to null and is out of range anyway.
    octets = transform(split(value, r"\."), lambda octet: octet.try_cast("int"))
    return forall(octets, lambda octet: octet.isNotNull() & (octet <= 255))


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex `pattern` and a cheap prefilter, `hint`, used to skip texts that cannot match.

    Matches that fail `check` are dropped. If `certain` is set, the format is conclusive and every
    remaining match is PII. Otherwise, a model classifies the matches.
    """

    pattern: str
    hint: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    certain: bool = False


_AT_PATTERN = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT )"
_DOT_PATTERN = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)"

CANDIDATE_GENERATORS = {
    "email": CandidateGenerator(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=True,
    ),
    "ip": CandidateGenerator(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip, certain=True
    ),
    "card": CandidateGenerator(r"[0-9](?:[ -]?[0-9])++", check=_is_card, certain=True),
    "phone": CandidateGenerator(
        r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone, certain=True
    ),
    # Fallbacks: the two patterns above greedily consume an adjacent number and then miss both.
    "loose_card": CandidateGenerator(
        r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)", check=_is_card
    ),
    "loose_phone": CandidateGenerator(
        r"(?<![\w+.-])(?:(?:\+\d{1,3} ?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\(?\d[\d ()./-]{5,18}\d)\b"
    ),
    "spelled_email": CandidateGenerator(
        rf"(?<![\w.-])[\w.-]++{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++",
        hint=rf"[\[( ](?:at|AT)[\]) ] ?[A-Za-z0-9-]++{_DOT_PATTERN}[A-Za-z0-9-]",
    ),
    "national_id": CandidateGenerator(
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    "iban": CandidateGenerator(
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    "hex_address": CandidateGenerator(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])", hint=":"
    ),
    # A long token containing a digit, or an uppercase letter after its first character.
    "secret": CandidateGenerator(
        r"(?<![\w+/-])(?=[\w+/-]{12})[A-Z]?+[a-z_+/-]*+[0-9A-Z][\w+/-]*+", hint=""
    ),
}

# Keywords that indicate the kind of value that follows, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "phone": "call|fax|handy|mobile|móvil|phone|tel|telefon|telephone|teléfono|téléphone",
    "identity": "passport|sécurité sociale|seguro social|social security|ssn|steuer-id|tax id",
    "bank": "account|compte|cuenta|iban|konto",
    "credential": "bearer|contraseña|key|mot de passe|passwd|password|passwort|secret|token",
    "contact": "contact|correo|courriel|e-mail|email|kontakt|mail|write to",
    "impersonal": "build|checksum|commit|invoice|isbn|order|serial|sha256|sku|total|version",
}

# Value formats that are evidence for or against PII.
_FORMAT_PATTERNS = {
    "phone": r"^(\+|\(\d{2,4}\) ?\d|\d{3}[ .-]\d{3}[ .-]\d{4}$|0\d{1,4}[ /-]\d)",
    "identity": r"^\d{3}-\d\d-\d{4}$",
    "date": r"^(\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](19|20)\d\d)( |$)",
    "issued_key": r"^(AKIA|ASIA|ghp_|sk_live_|xox[bp]-)",
    "bracketed": r"[\[(](at|dot|AT|DOT)[\])]",
    "domain": r"\W(com|de|edu|es|fr|net|org|uk)$",
}


def _extract_matches(text: Column, kind: str, generator: CandidateGenerator) -> Column:
    """Return a generator's matches in order, each with its preceding gap length and its context.

    Splitting on the pattern yields the gaps, which avoids searching the text again for each match.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(kind).alias("kind"),
                i.alias("serial"),
                value.alias("value"),
                length(gaps[i]).alias("gap"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        gaps = split(text, generator.pattern, -1)
        return when(
            size(values) > 0,
            let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps)),
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_if_matched)


def _features() -> Column:
    """Build a candidate's feature vector from its kind, character statistics, format and context."""
    value = col("value")
    left_context = lower("before")
    count_patterns = (r"\d+", "[A-Z]+", "[a-z]+", r"\.", "-", " ", ":", "/", "_")
    char_classes = ("0-9", "A-Z", "a-z", "0-9A-Fa-f", "AEIOUaeiou")
    features = [
        *(col("kind") == kind for kind in CANDIDATE_GENERATORS),
        length(value),
        length(_extract_digits(value)),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(
            length(regexp_replace(value, f"[^{c}]+", "")) / length(value)
            for c in char_classes
        ),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS.values()),
        *(
            left_context.rlike(rf"(?<!\pL)({keywords})(\PL+\pL{{1,6}})?\PL*$")
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        left_context.rlike("""[=:] ?["']?$"""),
        col("after").rlike(r"^ ?([%$€]|(EUR|USD|kg|km)\b)"),
    ]
    return array(*(feature.cast("double") for feature in features))


def find_candidate_spans(corpus: DataFrame) -> DataFrame:
    """Return each document's candidate spans: `kind`, `start`, `end`, `certain` and `features`.

    Document ids must be unique. Offsets are in code points, and `end` is exclusive. Only the
    matches are shuffled, by `doc_id`, to compute their offsets with a cumulative sum.
    """
    text = col("text")
    hints = sorted({generator.hint for generator in CANDIDATE_GENERATORS.values()})

    def extract_all_matches(has_hint: Column) -> Column:
        matches_by_kind = (
            when(
                has_hint[hints.index(generator.hint)],
                _extract_matches(text, kind, generator),
            )
            for kind, generator in CANDIDATE_GENERATORS.items()
        )
        return concat(*map(or_empty, matches_by_kind))

    matches = let(array(*(text.rlike(hint) for hint in hints)), extract_all_matches)
    match_window = Window.partitionBy("doc_id", "kind").orderBy("serial")
    checks = [
        when(col("kind") == kind, generator.check(col("value")))
        for kind, generator in CANDIDATE_GENERATORS.items()
        if generator.check
    ]
    certain_kinds = [
        kind for kind, generator in CANDIDATE_GENERATORS.items() if generator.certain
    ]
    return (
        corpus.select("doc_id", inline(matches))
        .repartition("doc_id")
        .withColumn(
            "end", F.sum(col("gap") + length("value")).over(match_window).cast("int")
        )
        .filter(coalesce(*checks, lit(True)))
        .select(
            "doc_id",
            "kind",
            (col("end") - length("value")).alias("start"),
            "end",
            col("kind").isin(certain_kinds).alias("certain"),
            _features().alias("features"),
        )
    )
