"""Validate a delivery: raw `(file_pos, entity, line)` records that arrive after the export.

Every line gets exactly one `outcome`: `accepted`, `header` (for rating headers), or the first
matching rejection reason out of `unknown_entity`, `blank`, `malformed`, `missing_field` and
`bad_value`.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    isnull,
    lit,
    regexp_extract,
    trim,
    when,
)

from starcast.functions import json_values
from starcast.functions.numbers import parse_decimal
from starcast.operators.frames import (
    require_empty,
    ensure_min_partitions,
    union_all,
    with_columns_once,
)
from starcast.sources.lines import number_in_file_order, scan_lines
from starcast.sources.ratings import is_header, rating_fields
from starcast.sources.tables import TABLE_SCHEMAS, is_table
from starcast.storage.scratch import materialize
from starcast.storage.versions import Version

ACCEPTED = "accepted"
HEADER = "header"
RATING = "rating"


class JsonField(NamedTuple):
    """A top-level JSON field and its parser, which returns the typed value or null."""

    name: str
    read: Callable[[Column], Column]


# Maps each typed column to its source JSON field.
COLUMN_SOURCES = {
    "user_id": JsonField("user_id", json_values.as_string),
    "business_id": JsonField("business_id", json_values.as_string),
    "stars": JsonField("stars", json_values.as_number),
    "average_stars": JsonField("average_stars", json_values.as_number),
    "review_count": JsonField("review_count", json_values.as_integer),
    "useful": JsonField("useful", json_values.as_integer),
    "funny": JsonField("funny", json_values.as_integer),
    "cool": JsonField("cool", json_values.as_integer),
    "yelping_since": JsonField("yelping_since", json_values.as_string),
    "open_days": JsonField("hours", json_values.as_entry_count),
    "slots": JsonField("time", json_values.as_entry_count),
}


@dataclass(frozen=True)
class Entity:
    """The columns of an entity's table. All are required unless listed in `optional`."""

    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that are never null in an accepted row."""
        return [column for column in self.columns if column not in self.optional]


ENTITIES = {
    "business": Entity(("business_id", "stars", "review_count", "open_days")),
    "user": Entity(
        (
            "user_id",
            "average_stars",
            "review_count",
            "useful",
            "funny",
            "cool",
            "yelping_since",
        )
    ),
    "review": Entity(
        ("user_id", "business_id", "stars"), optional=("business_id", "stars")
    ),
    "photo": Entity(("user_id", "business_id", "stars"), optional=("user_id", "stars")),
    "tip": Entity(("user_id", "business_id", "stars"), optional=("stars",)),
    "checkin": Entity(
        ("user_id", "business_id", "stars", "slots"), optional=("user_id", "stars")
    ),
    RATING: Entity(("user_id", "business_id", "stars"), optional=("stars",)),
}


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a table or a folder of files named like `user.json` or `rating-2.csv`."""
    if is_table(path):
        return spark.read.schema(TABLE_SCHEMAS["delivery_lines"]).parquet(path)
    entity = regexp_extract(input_file_name(), r"/([^/.-]*)[^/]*$", 1)
    return number_in_file_order(
        scan_lines(spark, path).select(entity.alias("entity"), "*"), "file_pos"
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _is_blank() -> Column:
    return trim("line") == ""


def _validate_json_lines(lines_df: DataFrame, entities: Sequence[str]) -> DataFrame:
    sources = {
        column: COLUMN_SOURCES[column]
        for name in entities
        for column in ENTITIES[name].columns
    }
    line, record = col("line"), col("_record")
    fields = json_values.extract_object_fields(
        col("_parsed"), line, (s.name for s in sources.values())
    )
    parsed_df = lines_df.withColumn("_parsed", json_values.parse_line(line))
    typed_df = with_columns_once(parsed_df, _record=fields).withColumns(
        {column: source.read(record[source.name]) for column, source in sources.items()}
    )

    def violates_not_null(column: str) -> Column:
        required_by = [name for name in entities if column in ENTITIES[name].required]
        return col("entity").isin(required_by) & col(column).isNull()

    missing_checks = (
        violates_not_null(c) & json_values.is_missing_or_null(record[s.name])
        for c, s in sources.items()
    )
    outcome = (
        when(_is_blank(), "blank")
        .when(record.isNull(), "malformed")
        .when(_any(missing_checks), "missing_field")
        .when(_any(map(violates_not_null, sources)), "bad_value")
        .otherwise(ACCEPTED)
    )
    return typed_df.select(*lines_df.columns, *sources, outcome.alias("outcome"))


def _validate_rating_lines(lines_df: DataFrame) -> DataFrame:
    user_id, business_id, stars_text = rating_fields(col("line"))
    typed_df = lines_df.withColumns(
        {"user_id": user_id, "business_id": business_id, "_stars": stars_text}
    ).withColumn("stars", parse_decimal(col("_stars")))
    outcome = (
        when(is_header(col("user_id")), HEADER)
        .when(_is_blank(), "blank")
        .when(_any(map(isnull, ENTITIES[RATING].required)), "missing_field")
        .when(col("_stars").isNotNull() & col("stars").isNull(), "bad_value")
        .otherwise(ACCEPTED)
    )
    return typed_df.withColumn("outcome", outcome).drop("_stars")


def validate_lines(
    lines_df: DataFrame, entity_filter: Sequence[str] | None = None
) -> DataFrame:
    """Add the typed columns and `outcome`, keeping only entities in `entity_filter` if given."""
    entity = col("entity")
    entities = entity_filter or list(ENTITIES)
    validated_dfs = []
    if json_entities := [name for name in entities if name != RATING]:
        validated_dfs.append(
            _validate_json_lines(
                ensure_min_partitions(lines_df.filter(entity.isin(json_entities))),
                json_entities,
            )
        )
    if RATING in entities:
        validated_dfs.append(_validate_rating_lines(lines_df.filter(entity == RATING)))
    if entity_filter is None:
        unknown_df = lines_df.filter(~entity.isin(entities).eqNullSafe(True))
        validated_dfs.append(unknown_df.withColumn("outcome", lit("unknown_entity")))
    return union_all(validated_dfs)


@dataclass(frozen=True)
class Delivery:
    """The validated lines of a delivery, parsed once and materialized."""

    checked: DataFrame
    entities: tuple[str, ...]

    @classmethod
    def check(
        cls,
        lines_df: DataFrame,
        entity_filter: Sequence[str] | None = None,
        strict: bool = False,
    ) -> Delivery:
        """Validate raw lines. With `strict`, raise if any line is rejected."""
        is_rejected = ~col("outcome").isin(ACCEPTED, HEADER)
        validated_df = validate_lines(lines_df, entity_filter).withColumn(
            "line", when(is_rejected, col("line"))
        )
        delivery = cls(
            materialize(validated_df, "delivery"), tuple(entity_filter or ENTITIES)
        )
        if strict:
            require_empty(
                delivery.rejected(), "the delivery has lines that can't be loaded"
            )
        return delivery

    def accepted(self, entity: str) -> DataFrame:
        """Return the accepted, typed rows for one entity, including duplicates."""
        condition = (col("entity") == entity) & (col("outcome") == ACCEPTED)
        return self.checked.filter(condition).select(
            "file_pos", *ENTITIES[entity].columns
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their original text and rejection `reason`."""
        return self.checked.filter(~col("outcome").isin(ACCEPTED, HEADER)).select(
            "file_pos", "entity", "line", col("outcome").alias("reason")
        )

    def report(self) -> DataFrame:
        """Count lines by `entity` and `outcome`."""
        return self.checked.groupBy("entity", "outcome").agg(
            count("*").alias("n_lines")
        )

    def write(self, version: Version) -> None:
        """Write one typed table per entity, plus the `quarantine` and `report` tables."""
        entity_tables = {entity: self.accepted(entity) for entity in self.entities}
        version.write(**entity_tables, quarantine=self.rejected(), report=self.report())
