"""Schemas and reader for the site's six JSON Lines files."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructField, StructType

from starcast.functions import json_values
from starcast.operators.frames import require_empty, with_columns_once
from starcast.sources.lines import SPLIT_KEYS, number_in_file_order, scan_lines

# Field parsers by declared type. Other types fall back to `try_cast`.
_READERS = {
    "string": json_values.as_string,
    "double": json_values.as_number,
    "bigint": json_values.as_integer,
    "map<string,string>": json_values.as_entries,
}


@dataclass(frozen=True)
class EntityFile:
    """A source file and its read schema. If `key` is set, the last line per key is current.

    A complete line contains every field not listed in `optional`; explicit nulls count as present.
    """

    file_name: str
    schema: str
    key: str | None = None
    optional: tuple[str, ...] = ()


# The files in a site export, keyed by table name.
ENTITY_FILES = {
    "business_profiles": EntityFile(
        "business.json",
        "business_id string, name string, stars double, review_count bigint,"
        " hours map<string,string>",
        key="business_id",
        optional=("name", "hours"),
    ),
    "user_profiles": EntityFile(
        "user.json",
        "user_id string, average_stars double, review_count bigint, useful bigint, funny bigint,"
        " cool bigint, yelping_since string",
        key="user_id",
    ),
    "reviews": EntityFile(
        "review_train.json",
        "user_id string, business_id string, stars double",
        optional=("business_id", "stars"),
    ),
    "photos": EntityFile("photo.json", "business_id string"),
    "tips": EntityFile("tip.json", "user_id string, business_id string"),
    "checkins": EntityFile(
        "checkin.json", "business_id string, time map<string,string>", key="business_id"
    ),
}


class EntityRows(NamedTuple):
    """A file's typed rows, plus the `file_pos`, `line` and `reason` of its unreadable lines."""

    rows: DataFrame
    unreadable: DataFrame


def read_entities(
    spark: SparkSession, path: str, entity_file: EntityFile, strict: bool = False
) -> EntityRows:
    """Parse a file once, keeping only the declared fields. Files with a key get a `file_pos`.

    A line is unreadable if it isn't exactly one JSON object (`malformed`), has a type mismatch
    (`bad_value`), or has no key (`missing_key`). Other missing fields become null. Map fields also
    accept a list or a string. With `strict`, raise if any line is unreadable or incomplete.
    """
    schema = StructType.fromDDL(entity_file.schema)
    line = col("line")
    record = col("_record")

    def parse_field(field: StructField) -> Column:
        parser = _READERS.get(
            field.dataType.simpleString(), lambda v: v.try_cast(field.dataType)
        )
        return parser(record[field.name])

    def any_field_matches(
        condition: Callable[[str], Column], names: Iterable[str]
    ) -> Column:
        return reduce(operator.or_, map(condition, names), lit(False))

    has_type_mismatch = any_field_matches(
        lambda c: isnull(c) & ~json_values.is_missing_or_null(record[c]), schema.names
    )
    required_fields = (
        name for name in schema.names if name not in entity_file.optional
    )
    reason = (
        when(record.isNull(), "malformed")
        .when(has_type_mismatch, "bad_value")
        .when(any_field_matches(isnull, filter(None, [entity_file.key])), "missing_key")
        .when(
            any_field_matches(lambda name: record[name].isNull(), required_fields),
            "missing_field",
        )
    )
    lines_df = scan_lines(spark, path).withColumn(
        "_parsed", json_values.parse_line(line)
    )
    fields = json_values.extract_object_fields(col("_parsed"), line, schema.names)
    parsed_df = (
        with_columns_once(lines_df, _record=fields)
        .withColumns({field.name: parse_field(field) for field in schema})
        .withColumn("reason", reason)
        .withColumn("line", when(isnotnull("reason"), line))
    )
    numbered_df = number_in_file_order(
        parsed_df.select(*schema.names, "line", "reason", *SPLIT_KEYS), "file_pos"
    )
    invalid_df = numbered_df.select("file_pos", "line", "reason").dropna()
    if strict:
        require_empty(
            invalid_df, f"some lines of {path} can't be read or are incomplete"
        )
    is_readable = isnull("reason") | (col("reason") == "missing_field")
    columns = ["file_pos", *schema.names] if entity_file.key else schema.names
    return EntityRows(
        numbered_df.filter(is_readable).select(*columns),
        invalid_df.filter(~is_readable),
    )
