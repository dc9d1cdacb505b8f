"""Tests for JSON Schema validation using handwritten cases and a recursive reference validator."""

import json
import random

import pytest
from pyspark.sql.functions import col

from starcast.llm.json_schema import parse_schema, parse_strict_json, schema_violations
from starcast.operators.frames import with_columns_once
from tests.llm.support import create_stored_table

OPTIONAL_POINT = {
    "$defs": {"a/point": {"type": "object", "required": ["x"]}},
    "anyOf": [{"$ref": "#/$defs/a~1point"}, {"type": "null"}],
}
NESTED_LISTS = {"type": "array", "items": {"$ref": "#"}}
PAIR = {
    "prefixItems": [{"type": "string"}, {"$ref": "#/prefixItems/0"}],
    "items": False,
}
TYPES = {
    "integer": int,
    "string": str,
    "array": list,
    "object": dict,
    "null": type(None),
}


@pytest.fixture(scope="module")
def violations_of(spark):
    violations_col = schema_violations(col("value"), col("schema"))

    def collect_violations(cases):
        rows = [
            (i, json.dumps(case[0]), json.dumps(case[1]))
            for i, case in enumerate(cases)
        ]
        df = create_stored_table(spark, rows, "i int, s string, v string")
        df = with_columns_once(
            df, schema=parse_schema(df.s), value=parse_strict_json(df.v)
        )
        return [
            violations
            for _, violations in sorted(df.select("i", violations_col).collect())
        ]

    return collect_violations


def test_reports_violation_for_each_keyword(violations_of):
    cases = [
        ({"const": {"a": 1, "b": None}}, {"b": None, "a": 1.0}, []),
        ({"const": None}, 0, ["$: const"]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0, ["$: exclusiveMinimum"]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 1, ["$: exclusiveMaximum"]),
        ({"items": {"multipleOf": 0.1}}, [0.3, 0.35, "0.35"], ["$[1]: multipleOf"]),
        (
            {"items": {"pattern": "^[a-z]+$"}},
            ["a" * 1_000_000, "a1", 1],
            ["$[1]: pattern"],
        ),
        (
            {"items": {"uniqueItems": True}},
            [[1, "1"], [[2], [2]], 3],
            ["$[1]: uniqueItems"],
        ),
        ({"uniqueItems": False}, [1, 1], []),
        ({"minProperties": 1}, {}, ["$: minProperties"]),
        ({"maxProperties": 0}, {"a": 1}, ["$: maxProperties"]),
        (PAIR, ["a", 1, "c"], ["$[1]: type", "$[2]: forbidden"]),
        (OPTIONAL_POINT, None, []),
        (OPTIONAL_POINT, {"x": 1}, []),
        (OPTIONAL_POINT, {"y": 1}, ["$: anyOf"]),
        ({"oneOf": [{"minimum": 0}, {"maximum": 9}]}, 5, ["$: oneOf"]),
        ({"not": {"type": "null"}}, None, ["$: not"]),
        ({"allOf": [{"minimum": 6}, {"maximum": 4}]}, 5, ["$: maximum", "$: minimum"]),
        (
            NESTED_LISTS,
            json.loads("[" * 40 + "1" + "]" * 40),
            ["$" + "[0]" * 40 + ": type"],
        ),
        ({"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "null"}, 1, ["$: type"]),
        ({"$ref": "#/nowhere"}, 1, ["$: $ref"]),
        ({"$ref": "other.json#"}, 1, ["$: $ref"]),
    ]
    assert violations_of(cases) == [expected for _, _, expected in cases]


def is_valid(value, schema, root):
    if isinstance(schema, bool):
        return schema

    def count_matches(schemas):
        return sum(is_valid(value, subschema, root) for subschema in schemas)

    fields = value if isinstance(value, dict) else {}
    items = value if isinstance(value, list) else []
    validators = {
        "type": lambda name: type(value) is TYPES[name],
        "minimum": lambda minimum: not isinstance(value, int) or value >= minimum,
        "required": lambda keys: not isinstance(value, dict) or set(keys) <= set(value),
        "properties": lambda props: all(
            is_valid(fields[k], props[k], root) for k in props if k in fields
        ),
        "items": lambda subschema: all(
            is_valid(item, subschema, root) for item in items
        ),
        "allOf": lambda schemas: count_matches(schemas) == len(schemas),
        "anyOf": lambda schemas: count_matches(schemas) > 0,
        "oneOf": lambda schemas: count_matches(schemas) == 1,
        "not": lambda subschema: not count_matches([subschema]),
        "$ref": lambda _: count_matches([root]),
    }
    return all(
        validators[keyword](constraint) for keyword, constraint in schema.items()
    )


def random_value(rng, depth):
    if not depth or rng.random() < 0.3:
        return rng.choice([None, 0, 1, 2, "a"])
    children = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 2))]
    return rng.choice([children, dict(zip(rng.sample("ab", 2), children))])


def random_schema(rng, depth):
    if not depth:
        type_schema = {"type": rng.choice(list(TYPES))}
        recursive_schema = {"items": {"$ref": "#"}}
        return rng.choice(
            [
                True,
                False,
                type_schema,
                recursive_schema,
                {"minimum": 1},
                {"required": ["a"]},
            ]
        )
    schema_a, schema_b = (random_schema(rng, rng.randrange(depth)) for _ in range(2))
    options = {
        "items": schema_a,
        "not": schema_b,
        "properties": {"a": schema_a, "b": schema_b},
    }
    options |= dict.fromkeys(["allOf", "anyOf", "oneOf"], [schema_a, schema_b])
    return dict(rng.sample(list(options.items()), rng.randint(1, 2)))


def test_random_nested_schemas_match_reference_validator(violations_of):
    rng = random.Random(0)
    cases = [(random_schema(rng, 5), random_value(rng, 3)) for _ in range(1000)]
    expected = [is_valid(value, schema, schema) for schema, value in cases]
    assert 0.3 < sum(expected) / len(cases) < 0.7
    assert [not violations for violations in violations_of(cases)] == expected
