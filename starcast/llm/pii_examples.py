"""Synthetic training sentences for the PII detector, for when no annotated corpus is available.

All values are fake: random characters in the format of either PII or similar-looking non-PII
values (hard negatives).
"""

from __future__ import annotations

import json
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.llm.pii_candidates import CONTEXT_KEYWORDS

# In a value format, each placeholder is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "?": ascii_lowercase,
    "^": ascii_uppercase + "234567",
    "*": ascii_letters + digits,
    "~": "AAEEEEIIOOUBCDGHHLMNNNRRSSTTTW",
}

_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## ### ####",
    "0# ## ## ## ##",
]
_NUMBERS = ["#" * 8, "#" * 9, "#" * 10, "#" * 11, "###-####", "### ## ####"]
_TOKENS = [
    placeholder * length
    for placeholder in "%*"
    for length in (12, 14, 16, 20, 24, 32, 40, 64)
]
_IBANS = ["DE## #### #### #### #### ##", "GB## ~~~~ #### #### #### ##", "FR" + "#" * 25]
_IBANS += ["NL##~~~~" + "#" * 10]
_BARE_ADDRESSES = [
    "????.??? at ???????.com",
    "?.????? at ????.de",
    "???? AT ???????.org",
]
_SITES = ["???? at ???????.com", "?????? at ??????.org", "????????? at ???????.net"]
_AMOUNTS = [
    "???? at 1#.##",
    "?????? at #.##",
    "??????? at #.#.#",
    "?? at #.##??",
    "~~~~ AT #.##",
]

# Each entry is (PII kind or None, preceding `CONTEXT_KEYWORDS` group or None, value formats).
_EXAMPLE_TEMPLATES = [
    ("email", "contact", ["?????@example.com", "???.####@mail#.example.org"]),
    ("ip", None, ["1##.1#.##.1##", "##.#.1##.##"]),
    # Oversample cards, since only one in ten random numbers passes the Luhn check.
    *[("card", None, ["4" + "#" * 15, "5### #### #### ####", "37" + "#" * 13])] * 4,
    ("phone", "phone", ["+# (###) ###-####", "+## ### #######"]),
    ("phone", None, ["+# (###) ###-####", "+## ### #######"]),
    (
        "spelled_email",
        None,
        ["????? [at] ???? [dot] com", "????(at)????.org", "?? at ?? dot net"],
    ),
    (
        "spelled_email",
        "contact",
        ["????.??? at example dot ??", "????? (at) ?????? (dot) ???"],
    ),
    (None, None, ["????? at ??? dot ??????", "?? at ????? dot ????"]),
    # A bare "at" before a dotted name is usually prose about a website, file, time or price.
    ("spelled_email", None, _BARE_ADDRESSES),
    ("spelled_email", "contact", _BARE_ADDRESSES + _SITES),
    (None, None, [*_SITES, "???? at ?????.????", "?? at ????.??"]),
    (None, None, _AMOUNTS),
    (None, "contact", _AMOUNTS),
    ("phone", None, _PHONES),
    ("phone", "phone", _PHONES + _NUMBERS),
    ("national_id", None, ["###-##-####"]),
    ("national_id", "identity", ["###-##-####", "### ## ####", "#" * 9]),
    (None, None, _NUMBERS),
    (None, "impersonal", [*_NUMBERS, "978-#-###-#####-#", "#.##.####", "###-###-####"]),
    (None, None, ["20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "3.#######"]),
    (None, None, ["3##.4##.##.#", "#### #### #### ###", "1 2 3 4 5 6", "#" * 14]),
    (None, None, ["1# ### ### km", "1.###.### €", "### ### ### EUR"]),
    ("iban", None, _IBANS),
    ("iban", "bank", _IBANS),
    (None, "impersonal", ["~~## ^^^^ ^^^^", "~~##^^^^^^^^"]),
    (
        "hex_address",
        None,
        ["2001:db8::%%%%:%%%", ":".join(["%%%%"] * 8), ":".join(["%%"] * 6)],
    ),
    (None, None, ["1#:3#:0#", "#:##:##", "0#:1#:2#:##"]),
    ("secret", "credential", _TOKENS),
    ("secret", "credential", [*_TOKENS, "??????####??", "~???????##_???"]),
    ("secret", None, ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk_live_" + "*" * 24]),
    (None, "impersonal", _TOKENS),
    (
        None,
        None,
        ["%" * 12, "%" * 32, "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
    ),
    (None, None, ["~" * length for length in (12, 13, 14, 16, 18, 20, 24)]),
    (
        None,
        None,
        [
            "???~?????~?????",
            "~~~~_~~~~~_~~~~~",
            "????/20##/0#/??????",
            "???????-????-v#",
        ],
    ),
]
_SEPARATORS = [" ", ": ", "=", ' = "', " is "]
_ENDINGS = [" ", ". ", ", ", '" ', "\n"]


def generate_synthetic_examples(
    spark: SparkSession, rows_per_template: int = 200
) -> DataFrame:
    """Generate deterministic example sentences as `doc_id`, `text` and ground-truth `spans`."""

    def choose_by_hash(choices: Column, *salt: Column) -> Column:
        return choices[pmod(xxhash64("id", choices, *salt), size(choices)).cast("int")]

    def fill_placeholders(value_format: Column) -> Column:
        def substitute_char(char: Column, position: Column) -> Column:
            replacements = (
                when(
                    char == placeholder,
                    choose_by_hash(split(lit(alphabet), ""), value_format, position),
                )
                for placeholder, alphabet in _ALPHABETS.items()
            )
            return coalesce(*replacements, char)

        return array_join(transform(split(value_format, ""), substitute_char), "")

    records = [
        {
            "kind": kind,
            "leads": (
                [
                    keyword + sep
                    for keyword in CONTEXT_KEYWORDS[context].split("|")
                    for sep in _SEPARATORS
                ]
                if context
                else [""]
            ),
            "layouts": value_formats,
        }
        for kind, context, value_formats in _EXAMPLE_TEMPLATES
    ]
    schema = "array<struct<kind: string, leads: array<string>, layouts: array<string>>>"
    templates = from_json(lit(json.dumps(records)), schema)
    template = templates[(col("id") % len(records)).cast("int")]
    sentence_parts = spark.range(rows_per_template * len(records)).select(
        col("id").alias("doc_id"),
        template["kind"].alias("kind"),
        concat(
            fill_placeholders(lit("??????? ??? ????? ")),
            choose_by_hash(template["leads"]),
        ).alias("before"),
        fill_placeholders(choose_by_hash(template["layouts"])).alias("value"),
        concat(
            choose_by_hash(lit(_ENDINGS)), fill_placeholders(lit("???? ??????"))
        ).alias("after"),
    )
    start = F.length("before")
    span = struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return sentence_parts.select(
        "doc_id",
        concat("before", "value", "after").alias("text"),
        when(col("kind").isNotNull(), array(span)).alias("spans"),
    )
