"""Value-level tests for column expressions. The malformed JSON is synthetic test data."""

import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, struct

from starcast.functions import attributes, json_values, numbers, text
from starcast.operators.frames import create_small_df
from starcast.session import settings


def apply(spark, function, values, data_type="string"):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid = {"4": 4.0, " -4. ": -4.0, "+.5": 0.5, "2e-05": 2e-05, "1E+2": 100.0}
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "4\n",
        "\t4",
        "４",
        "1 2",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(spark, numbers.parse_decimal, expected) == expected


def test_floor_power_of_two_is_exact_beyond_double_precision(spark):
    expected = {1: 1, 3: 2, 8: 8, 2**29: 2**29, 2**60 - 1: 2**59}
    assert apply(spark, numbers.floor_power_of_two, expected, "bigint") == expected


def test_round_half_up_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    expected = {
        0.1234567896: 0.12345679,
        1 / 1024: 0.000976563,
        -1 / 1024: -0.000976563,
        -1e-17: 0,
    }
    actual = apply(
        spark, lambda value: numbers.round_half_up(value, 9), expected, "double"
    )
    assert actual == expected
    assert math.copysign(1, actual[-1e-17]) == 1


def test_words_keeps_empty_tokens_and_splits_only_on_spaces_and_newlines(spark):
    expected = {"a  B,": ["a", "", "B,"], "": [""], "a\r\nb\rc\n": ["a", "b", "c", ""]}
    expected["a\tb\xa0c"] = ["a\tb\xa0c"]
    assert apply(spark, text.words, expected) == expected


def test_leading_year_requires_four_leading_ascii_digits(spark):
    expected = {
        "2015-00-00": 2015,
        "00071": 7,
        "03/27/2015": None,
        " 2015": None,
        "-201": None,
    }
    assert apply(spark, attributes.leading_year, expected) == expected


def test_vote_total_is_null_only_on_null_input_or_final_sum_overflow(spark):
    max_long = 2**63 - 1
    votes = [(1, 2, 3), (1, None, 3), (max_long, 1, 0), (max_long, 1, -1)]
    df = create_small_df(spark, votes, "useful bigint, funny bigint, cool bigint")
    assert df.select(attributes.vote_total()).collect() == [
        (6,),
        (None,),
        (None,),
        (max_long,),
    ]


def test_entry_count_supports_maps_arrays_and_strings(spark):
    values = [([("a", "5"), ("b", "1")], ["x"], "abc"), (None, None, None)]
    df = create_small_df(
        spark, values, "m map<string,string>, a array<string>, s string"
    )
    counts_df = df.select(*(attributes.entry_count(df, name) for name in df.columns))
    assert counts_df.collect() == [(2, 1, 3), (0, 0, 0)]


def test_utc_month_ignores_session_time_zone(spark):
    df = create_small_df(
        spark, [(datetime(2021, 1, 31, 23, 30, tzinfo=UTC),)], "at timestamp"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert df.select(attributes.utc_month("at")).first()[0] == date(2021, 1, 1)


def parse_fields(line):
    return json_values.extract_object_fields(json_values.parse_line(line), line, ["a"])


def test_line_must_be_exactly_one_json_object(spark):
    valid = ["{}", ' {"a" : 1}\t', '{"b": {"a": [1, "]"]}}']
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        "{}]",
        '{"a":1,}',
    ]
    invalid += ['{"a":NaN}', "{'a':1}", "{a:1}", '{"a":01}', '{"a":"\t"}', "{} // note"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        apply(spark, lambda line: parse_fields(line).isNotNull(), expected) == expected
    )


def test_json_values_are_never_coerced(spark):
    def extract_typed_values(line):
        extractors = (
            json_values.as_string,
            json_values.as_integer,
            json_values.as_number,
        )
        value = parse_fields(line)["a"]
        return struct(
            *(extract(value) for extract in extractors),
            json_values.as_entry_count(value),
        )

    expected = {
        r'{"a": "4\u00e9"}': ("4é", None, None, None),
        '{"a": "4"}': ("4", None, None, None),
        '{"a": -4}': (None, -4, -4.0, None),
        '{"a": 4.0}': (None, None, 4.0, None),
        '{"a": 4e0}': (None, None, 4.0, None),
        '{"a": 9223372036854775808}': (None, None, 2.0**63, None),
        '{"a": true}': (None, None, None, None),
        '{"a": [1]}': (None, None, None, None),
        '{"a": {"x": null, "y": {"z": 1}}}': (None, None, None, 2),
        '{"a": null}': (None, None, None, 0),
        '{"A": 4}': (None, None, None, 0),
    }
    assert apply(spark, extract_typed_values, expected) == expected
