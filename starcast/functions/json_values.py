"""JSON parsing without type coercion.

`from_json` coerces numbers and objects to strings and can't distinguish a missing field from an
invalid one. VARIANT preserves each value's JSON type, so these functions can validate it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    is_variant_null,
    lit,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_line(line: Column) -> Column:
    """Parse a JSON line into a VARIANT for `extract_object_fields`.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed
    as the array `[line, hash of line]`, whose second element is the hash only if nothing followed.
    """
    return try_parse_json(
        concat(lit("["), line, lit(","), xxhash64(line).cast("string"), lit("]"))
    )


def extract_object_fields(
    parsed: Column, line: Column, field_names: Iterable[str]
) -> Column:
    """Return the given top-level fields as a struct, or null unless the line is exactly one object."""
    schema = ", ".join(f"{name}: variant" for name in field_names)
    is_single_value = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(line)
    return when(is_single_value, try_variant_get(parsed, "$[0]", f"struct<{schema}>"))


def is_missing_or_null(value: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a 64-bit JSON integer (no decimal point or exponent) as a bigint, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return any JSON number as a double, or null for other types."""
    is_numeric = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_numeric, value.try_cast("double"))


def as_entry_count(value: Column) -> Column:
    """Count a JSON object's entries. Return 0 for a missing or null field, and null for other types."""
    n_entries = array_size(map_keys(value.try_cast("map<string,variant>")))
    return when(is_missing_or_null(value), 0).otherwise(n_entries)


def as_entries(value: Column) -> Column:
    """Return a string map of an object's entries, an array's elements or a string's code points.

    Elements and code points are keyed by index.
    """
    elements = coalesce(
        value.try_cast("array<string>"),
        regexp_extract_all(as_string(value), lit("(?s)."), 0),
    )
    indexed_entries = transform(
        elements, lambda element, index: struct(index.cast("string"), element)
    )
    return coalesce(
        value.try_cast("map<string,string>"), map_from_entries(indexed_entries)
    )
