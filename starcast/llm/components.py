"""Connected components of an edge list, computed without collecting it to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from starcast.operators.salting import salted_lookups
from starcast.storage.scratch import materialize


def _build_distinct_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Materialize the distinct edges, directed from `high` to `low` id, excluding self-loops."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = df.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
    return materialize(edges, "edges")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to its component's minimum id, as `class_id`.

    The minimum id itself gets no row. Each iteration redirects a node's edge from its parent
    (smallest neighbor) to its grandparent, and moves its other edges to the parent. This pointer
    jumping halves path lengths, so the iteration count is logarithmic in component size. To avoid
    skew, high-degree nodes only go through aggregations and salted lookups. Each iteration is
    materialized, so losing an executor recomputes only one iteration.
    """
    edges = _build_distinct_edges(edge_list, edge_list[0], edge_list[1], lit(True))
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        edges_with_parents = salted_lookups(
            edges, high=parents, low=parents.toDF("low", "onward")
        )
        is_parent_edge = col("low") == col("parent")
        edges = _build_distinct_edges(
            edges_with_parents,
            when(is_parent_edge, col("high")).otherwise(col("parent")),
            coalesce("onward", "low"),
            moved=~is_parent_edge | col("onward").isNotNull(),
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("class_id"))
