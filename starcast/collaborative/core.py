"""K-core filtering: iteratively remove users and businesses with too few ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, shiftright, struct, when

from starcast.collaborative.ratings import CELL, SIDES, RatingMatrix
from starcast.concurrency import map_concurrently
from starcast.operators.keyed import count_per_key, join_counts
from starcast.operators.salting import salted_lookups, split_by_keys
from starcast.sources.ratings import PAIR
from starcast.storage.scratch import materialize


def extract_k_core(
    matrix: RatingMatrix, min_user_n: int, min_business_n: int
) -> DataFrame:
    """Return the largest subset of ratings where every user and business meets its minimum count.

    Each row has both ids, `rating`, and the `user_n` and `business_n` counts within the subset.
    Nodes below the minimum degree are pruned until none remain. Degrees are computed once, and
    each iteration only decrements those of the dropped nodes' neighbours.
    """
    meets_minimums = (col("user_n") >= min_user_n) & (
        col("business_n") >= min_business_n
    )
    ratings = matrix.entries.filter(meets_minimums).select(*CELL, "rating")
    # Build a bipartite graph with even node ids for users and odd node ids for businesses.
    nodes = [2 * col(index_col) + parity for parity, index_col in enumerate(CELL)]
    edge_structs = (
        struct(a.alias("dropped"), b.alias("node")) for a, b in (nodes, nodes[::-1])
    )
    edges = ratings.select(inline(array(*edge_structs)))
    parity = col("node") % 2
    is_below_min = col("n") < when(parity == 0, min_user_n).otherwise(min_business_n)

    degrees = materialize(count_per_key("node", n=edges), "core-counts")
    while not (low_degree := degrees.filter(is_below_min)).isEmpty():
        dropped = materialize(
            low_degree.select(col("node").alias("dropped")), "core-dropped"
        )
        decrements = count_per_key("node", lost=split_by_keys(edges, dropped)[0])
        remaining = join_counts(degrees.filter(~is_below_min), "node", decrements)
        degrees = materialize(
            remaining.selectExpr("node", "n - lost AS n"), "core-counts"
        )

    def build_core_lookup(side: str) -> DataFrame:
        counts = degrees.filter(parity == SIDES.index(side)).select(
            shiftright("node", 1), "n"
        )
        table = matrix.users if side == "user" else matrix.businesses
        ids = table.select(f"{side}_no", f"{side}_id")
        return materialize(
            counts.toDF(f"{side}_no", f"{side}_n").join(ids, f"{side}_no"), side
        )

    users, businesses = map_concurrently(ratings.sparkSession, build_core_lookup, SIDES)
    core = salted_lookups(ratings, business_no=businesses, user_no=users).dropna(
        subset=list(PAIR)
    )
    return core.select(*PAIR, "rating", "user_n", "business_n")
