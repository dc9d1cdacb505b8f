"""Helpers to create, union and validate DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, count, inline, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.errors import BadInputError


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark has size statistics."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that labels each row with its source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    With a plain projection, predicate pushdown would duplicate the expression for every reference
    in a downstream filter. Producing the columns through a generator blocks that pushdown.
    """
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def aggregate_to_rows(
    rows: DataFrame, agg_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per set of named aggregates, all computed in a single pass."""
    structs = (
        struct(*(expr.alias(name) for name, expr in spec.items())) for spec in agg_specs
    )
    return rows.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def limit_sketch_partitions(rows: DataFrame, max_partitions: int = 8192) -> DataFrame:
    """Cap the partition count, since a single task has to merge all per-partition sketches."""
    return rows.coalesce(max_partitions)


def fingerprint(rows: DataFrame) -> str:
    """Return a content hash that is independent of storage layout. Rows must be distinct."""
    n, digest = rows.agg(
        count("*"), F.hex(bit_xor(xxhash64(*sorted(rows.columns))))
    ).first()
    return f"{n}-{digest or 0}"


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `BadInputError` with an example row if `invalid_df` is not empty."""
    if examples := invalid_df.take(1):
        raise BadInputError(f"{message}, such as {examples[0].asDict()}")
