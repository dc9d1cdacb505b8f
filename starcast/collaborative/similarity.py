"""Pearson similarity of businesses over the users who rated both (Sarwar et al., 2001).

The correlation needs a few sums per business pair, to which each common user adds one term. Most
co-rated pairs have too few common users, so terms aren't shuffled. Instead, each business's task
receives its users' other ratings, aggregates them locally and drops the pairs that can't qualify.
Businesses in a cluster (`district`) share a task, which gets a single copy of each user's ratings.

A user with n ratings produces n^2 / 2 terms, so two optimizations handle the skew from heavy users.
Neither changes the result.

* Prefix filtering (Chaudhuri et al., 2006): a pair needs three common users, so it is still
  generated by the lightest of them when each business defers its two heaviest users. The deferred
  terms are looked up afterwards, only for the generated pairs, so a user who rated everything
  costs a linear join.
* Tiling: their remaining ratings are split into blocks, and each pair of blocks forms a tile that
  any task can aggregate. Row and task sizes don't grow with a user's rating count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_remove,
    asc,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from starcast.collaborative.ratings import CELL, RatingMatrix
from starcast.functions.numbers import round_half_up
from starcast.operators.intersection import find_common_members
from starcast.operators.keyed import count_per_key, lookup, top_per_key
from starcast.operators.salting import (
    explode_salts,
    hash_salt,
    salted_lookup,
    salted_lookups,
)
from starcast.storage.scratch import materialize, materialize_compact

# Optional entry column that flags holdout entries, which a second model must exclude.
ASIDE = "aside"

# Optional entry column. A pair is a candidate (`proposed`) if it shares a bucket for some user.
BUCKET = "bucket"

TERMS_PER_TASK = 1_000_000
RATERS_PER_TASK = 50_000

# With fewer tasks, ratings are replicated too little to justify the cost of clustering.
MIN_TASKS_BY_DISTRICT = 16

# A business key and rating are shuffled as one bit-packed `code`, with the quantized rating
# (its level) in the low bits.
_LEVEL_BITS = 6
_LEVELS_PER_STAR = 4
_MIDDLE_LEVEL = 2 ** (_LEVEL_BITS - 1)

# Sufficient statistics for a business pair, mapped to their aggregate functions.
_SUMS = {
    **dict.fromkeys(("n", "x", "y", "xx", "yy", "xy"), F.sum),
    **dict.fromkeys(("min_x", "min_y"), F.min),
    **dict.fromkeys(("max_x", "max_y"), F.max),
}


@dataclass(frozen=True)
class PearsonSimilarity:
    """Pearson similarity for business pairs with at least `min_common` common users.

    A user with more than `block_size` ratings is heavy; that setting only affects performance.
    """

    min_common: int = 3
    block_size: int = 512

    def compute(
        self, matrix: RatingMatrix, target_businesses: DataFrame | None = None
    ) -> DataFrame:
        """Return business keys `a` < `b` with `n_common` and `similarity` rounded to 9 decimals.

        A pair is omitted if either business has zero rating variance over the common users.
        `target_businesses`, a materialized table of distinct `business_no`, restricts the result
        to pairs that include at least one of them.
        """
        complete_sums, terms = self._terms(matrix, target_businesses)
        return self.correlate_sums(complete_sums).unionByName(self.correlate(terms))

    def compute_with_and_without(
        self, matrix: RatingMatrix
    ) -> tuple[DataFrame, DataFrame]:
        """Compute similarities with and without the holdout (`aside`) in one pass over pairs."""
        complete_sums, terms = self._terms(matrix, None, ASIDE)
        sums = complete_sums.unionByName(materialize(total(terms, ASIDE), "sums"))
        return self.correlate(sums), self.correlate(sums.filter(~col(ASIDE)))

    def entries(
        self, matrix: RatingMatrix, target_businesses: DataFrame | None = None
    ) -> DataFrame:
        """Return the ratings of businesses with enough users, flagging targets as `wanted`.

        Ratings are centred on their business's rounded mean, which keeps the sums small and exact.
        """
        entries = matrix.entries.filter(col("business_n") >= self.min_common).select(
            *CELL,
            "user_n",
            "business_n",
            (col("rating") - rint("business_mean")).alias("rating"),
            ASIDE if ASIDE in matrix.entries.columns else lit(False).alias(ASIDE),
        )
        if target_businesses is None:
            return entries.withColumn("wanted", lit(True))
        target_flags = target_businesses.select(
            "business_no", lit(True).alias("wanted")
        )
        return salted_lookup(entries, target_flags, "business_no").fillna(False)

    def light_sums(
        self, matrix: RatingMatrix, entries: DataFrame, *extra_cols: str
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize sums over light users: complete sums with enough users, and partial sums.

        Sums are partial if the two businesses may share a heavy user, or if both have so many
        users that aggregation spans several tasks. `extra_cols` names the optional columns to use.
        """
        is_heavy = col("user_n") > self.block_size
        n_terms, max_business_no, has_heavy_users = entries.agg(
            F.sum(when(~is_heavy, (col("user_n") - 1) / 2)),
            F.max("business_no"),
            bool_or(is_heavy),
        ).first()
        light_entries = entries.filter(~is_heavy & (col("user_n") > 1))
        payload_cols = ["rating", *extra_cols]
        if has_heavy_users:
            # Each heavy user sets one of 64 bits, so disjoint bitmasks mean no common heavy user.
            user_bit = expr("shiftleft(1L, int(pmod(xxhash64(user_no), 64)))")
            bitmasks = (
                entries.filter(is_heavy)
                .groupBy("business_no")
                .agg(bit_or(user_bit).alias("bits"))
            )
            light_entries = salted_lookup(
                light_entries, materialize(bitmasks, "heavy-bits"), "business_no"
            )
            light_entries = light_entries.fillna(0, "bits")
            payload_cols = [*payload_cols, "bits"]
        light_entries = _encode_entries(
            light_entries,
            "int" if (max_business_no or 0) < 2 ** (31 - _LEVEL_BITS) else "bigint",
        )
        # Lists are cheap to shuffle but costly to aggregate, so size the tasks by term count.
        default_parallelism = entries.sparkSession.sparkContext.defaultParallelism
        num_tasks = math.ceil((n_terms or 0) / TERMS_PER_TASK)
        if num_tasks < MIN_TASKS_BY_DISTRICT:
            light_entries = light_entries.withColumn("district", col("business_no"))
        else:
            light_entries = salted_lookup(
                light_entries, matrix.districts(), "business_no"
            )
        sums = _aggregate_co_ratings(
            _generate_co_ratings(
                light_entries,
                ["code", *payload_cols],
                max(default_parallelism, num_tasks),
            )
        )
        may_qualify = col("unfinished") | (col("n_common") >= self.min_common)
        sums = materialize_compact(
            sums.filter(may_qualify).drop("n_common"), "light-sums"
        )
        complete_sums = sums.filter("NOT unfinished")
        partial_sums = sums.filter("unfinished")
        return complete_sums.drop("unfinished"), partial_sums.drop("unfinished")

    def _terms(
        self, matrix: RatingMatrix, target_businesses: DataFrame | None, *flags: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the complete sums, and all terms of other pairs that may reach `min_common`."""
        entries = self.entries(matrix, target_businesses)
        is_heavy = col("user_n") > self.block_size
        complete_sums, light_terms = self.light_sums(matrix, entries, *flags)
        if matrix.max_user_n <= self.block_size:
            return complete_sums, light_terms
        heavy_entries = entries.filter(is_heavy)
        heaviest_first = [desc("user_n"), asc("user_no")]
        deferred_entries = top_per_key(
            heavy_entries, ["business_no"], heaviest_first, self.min_common - 1
        )
        flags = deferred_entries.select(*CELL, lit(True).alias("held"))
        heavy_entries = materialize(
            lookup(heavy_entries, flags, *CELL).fillna(False), "heavy"
        )
        candidate_terms = light_terms.unionByName(
            self._tile_terms(heavy_entries.filter(~col("held")))
        )
        sums = materialize(total(candidate_terms, ASIDE), "sums")
        return complete_sums, sums.unionByName(
            compute_deferred_terms(sums, heavy_entries)
        )

    def _tile_terms(self, entries: DataFrame) -> DataFrame:
        """Compute the terms within and between each user's blocks, balanced across tasks."""
        user_counts = materialize(
            count_per_key("user_no", size=entries), "proposing-users"
        )
        block = hash_salt(CELL, "size", self.block_size).alias("block")
        blocks = listed(
            salted_lookup(entries, user_counts, "user_no"), "user_no", "size", block
        )
        replicated = blocks.withColumn(
            "partner", explode_salts("size", self.block_size)
        )
        replicated = replicated.filter(col("partner") != col("block"))
        # To avoid duplicates, pair two target businesses only with the earlier block on the left.
        is_later_block = col("partner") < col("block")
        right_entries = F.filter(
            "entries", lambda entry: is_later_block | ~entry["wanted"]
        )
        join_keys = ["user_no", "i", "j"]
        left = replicated.select(
            "user_no", "block", "partner", _filter_target_entries()
        ).toDF(*join_keys, "left")
        right = replicated.select("user_no", "partner", "block", right_entries).toDF(
            *join_keys, "others"
        )
        # Tiles are small but costly to aggregate, so Spark must not coalesce their partitions.
        num_tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = left.filter(size("left") > 0).repartition(num_tasks, *join_keys)
        right = right.filter(size("others") > 0).repartition(num_tasks, *join_keys)
        tiles = left.join(right.hint("merge"), join_keys)
        cross_block_terms = _compute_cross_list_terms(
            tiles.select(explode("left").alias("own"), "others")
        )
        return compute_intra_list_terms(blocks).unionByName(cross_block_terms)

    def correlate(self, terms: DataFrame) -> DataFrame:
        """Compute similarities as in `compute`. `terms` must include every term of each pair."""
        return self.correlate_sums(total(terms))

    def correlate_sums(self, sums: DataFrame) -> DataFrame:
        """Like `correlate`, for terms already aggregated to one row per business pair."""
        n, x, y, xx, yy, xy, min_x, min_y, max_x, max_y = map(col, _SUMS)
        variance_product = greatest((n * xx - x * x) * (n * yy - y * y), lit(0.0))
        pearson = coalesce(try_divide(n * xy - x * y, sqrt(variance_product)), lit(0.0))
        similarity = round_half_up(greatest(least(pearson, lit(1.0)), lit(-1.0)), 9)
        valid_pairs = sums.filter(
            (n >= self.min_common) & (min_x < max_x) & (min_y < max_y)
        )
        return valid_pairs.select(
            "a", "b", n.alias("n_common"), similarity.alias("similarity")
        )


def with_business_ids(similarities: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Replace surrogate keys with the ids `business_a` and `business_b`, the smaller id first."""
    with_ids = matrix.with_business_ids(similarities, business_a="a", business_b="b")
    return with_ids.select("business_a", "business_b", "n_common", "similarity")


def _encode_entries(entries: DataFrame, code_type: str) -> DataFrame:
    """Add the bit-packed `code`, and set `rating` to null where it is encoded losslessly."""
    scaled_rating = col("rating") * _LEVELS_PER_STAR
    is_encodable = (scaled_rating == rint(scaled_rating)) & (
        F.abs(scaled_rating) < _MIDDLE_LEVEL
    )
    level = when(is_encodable, scaled_rating + _MIDDLE_LEVEL).otherwise(0).cast("int")
    code = (shiftleft("business_no", _LEVEL_BITS) + level).cast(code_type)
    return entries.withColumns(
        {"code": code, "rating": when(~is_encodable, col("rating"))}
    )


def _decode_entry(end: str) -> dict[str, Column]:
    """Unpack the business key and rating of the `own` or `other` entry."""
    code = col(f"{end}_code")
    level = code.bitwiseAND(2**_LEVEL_BITS - 1)
    return {
        f"{end}_business_no": shiftright(code, _LEVEL_BITS),
        f"{end}_rating": coalesce(
            f"{end}_rating", (level - _MIDDLE_LEVEL) / _LEVELS_PER_STAR
        ),
    }


def _replicate_to_tasks(
    entries: DataFrame, payload_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Replicate a user's rating arrays to each `task` that owns entries, indexed by `places`.

    An entry owns its pairs with all later entries. The sort order makes the owner the target
    business, or else the one with fewer users, which limits the work for popular businesses. Owners
    with very many users are salted across tasks; they come after the first `n_whole` entries.
    """
    salt = hash_salt(["user_no"], "business_n", RATERS_PER_TASK)
    task = pmod(F.hash("district") + salt, num_tasks).cast("int").alias("task")
    entry = struct(
        (~col("wanted")).alias("unwanted"), "business_n", *payload_cols, task
    )
    by_user = entries.select("user_no", entry.alias("entry")).repartition(
        num_tasks, "user_no"
    )
    entry_lists = by_user.groupBy("user_no").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    owners = F.filter(
        F.slice("entries", 1, size("entries") - 1), lambda owner: ~owner["unwanted"]
    )
    # Arrays of primitives are much smaller than an array of structs.
    entry_lists = entry_lists.select(
        *(col("entries")[name].alias(name) for name in payload_cols),
        owners["task"].alias("tasks"),
        size(
            F.filter(owners, lambda owner: owner["business_n"] <= RATERS_PER_TASK)
        ).alias("n_whole"),
    )
    entry_lists = entry_lists.withColumn(
        "rating", when(isnotnull(array_max("rating")), col("rating"))
    )
    if "bits" in payload_cols:
        may_share_heavy_user = size(array_remove("bits", 0)) > 1
        entry_lists = entry_lists.withColumn(
            "bits", when(may_share_heavy_user, col("bits"))
        )
    replicated = entry_lists.withColumn("task", explode(array_distinct("tasks")))
    offset = col("skip")
    replicated = replicated.withColumn(
        "skip", array_position("tasks", col("task")).cast("int") - 1
    )
    positions = sequence(lit(0), size("tasks") - offset - 1)
    return replicated.select(
        "task",
        F.filter(positions, lambda i: get("tasks", offset + i) == col("task")).alias(
            "places"
        ),
        (col("n_whole") - offset).alias("n_whole"),
        *(
            F.slice(name, offset + 1, size("code") - offset).alias(name)
            for name in payload_cols
        ),
    )


def _generate_co_ratings(
    entries: DataFrame, payload_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Generate each user's rating pairs as `own_` and `other_` columns, in the owner's `task`."""
    partitioned = _replicate_to_tasks(entries, payload_cols, num_tasks).repartitionById(
        num_tasks, "task"
    )
    owners = partitioned.withColumn("own", explode("places"))
    pairs = owners.withColumn(
        "other", explode(sequence(col("own") + 1, size("code") - 1))
    )
    for end in ("own", "other"):
        values = {f"{end}_{name}": get(name, end) for name in payload_cols}
        pairs = pairs.withColumns(values).withColumns(_decode_entry(end))
    return pairs.withColumn("split", col("own") >= col("n_whole")).drop(*payload_cols)


def _aggregate_co_ratings(co_ratings: DataFrame) -> DataFrame:
    """Aggregate co-ratings without a shuffle. `n_common` includes holdout (`aside`) ratings."""
    group_cols = ["own_business_no", "other_business_no", "task"]
    has_holdout = "own_aside" in co_ratings.columns
    flags = {"unfinished": col("split")}
    if "own_bits" in co_ratings.columns:
        shared_bits = coalesce(col("own_bits").bitwiseAND(col("other_bits")), lit(0))
        flags["unfinished"] |= shared_bits != 0
    if "own_bucket" in co_ratings.columns:
        flags["proposed"] = col("own_bucket") == col("other_bucket")
    own, other = (col(f"{end}_business_no").cast("bigint") for end in ("own", "other"))
    x = when(own < other, col("own_rating")).otherwise(col("other_rating"))
    y = when(own < other, col("other_rating")).otherwise(col("own_rating"))
    is_holdout = col("own_aside") | col("other_aside") if has_holdout else lit(False)
    terms = co_ratings.withColumns({ASIDE: is_holdout, **_pearson_terms(x, y), **flags})
    sums = terms.groupBy(*group_cols, ASIDE).agg(
        *(agg_func(name).alias(name) for name, agg_func in _SUMS.items()),
        *(bool_or(name).alias(name) for name in flags),
    )
    n_common = (
        F.sum("n").over(Window.partitionBy(*group_cols)) if has_holdout else col("n")
    )
    pair_cols = least(own, other).alias("a"), greatest(own, other).alias("b")
    return sums.select(*pair_cols, ASIDE, *_SUMS, *flags, n_common.alias("n_common"))


def listed(entries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Collect each group's `entries` into an array, targets first. Groups must be small."""
    collected = collect_list(struct("wanted", "business_no", "rating", ASIDE))
    return entries.groupBy(*group_cols).agg(
        sort_array(collected, asc=False).alias("entries")
    )


def _filter_target_entries() -> Column:
    return F.filter("entries", lambda entry: entry["wanted"])


def compute_intra_list_terms(entry_lists: DataFrame) -> DataFrame:
    """Compute terms between each target entry and later entries in its list (upper triangle)."""
    owners = entry_lists.select(
        "entries", posexplode(_filter_target_entries()).alias("place", "own")
    )
    later_entries = F.slice("entries", col("place") + 2, size("entries"))
    return _compute_cross_list_terms(owners, later_entries)


def _compute_cross_list_terms(
    owners: DataFrame, other_entries: Column | str = "others"
) -> DataFrame:
    own, other = col("own"), col("other")
    is_ascending = own["business_no"] < other["business_no"]
    co_ratings = owners.select(own, explode(other_entries).alias("other")).select(
        least(own["business_no"], other["business_no"]).alias("a"),
        greatest(own["business_no"], other["business_no"]).alias("b"),
        (own[ASIDE] | other[ASIDE]).alias(ASIDE),
        when(is_ascending, own["rating"]).otherwise(other["rating"]).alias("x"),
        when(is_ascending, other["rating"]).otherwise(own["rating"]).alias("y"),
    )
    return _to_pearson_terms(co_ratings)


def _pearson_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return one user's contribution to a pair's sums, given ratings `x` of `a` and `y` of `b`."""
    return dict(zip(_SUMS, (lit(1), x, y, x * x, y * y, x * y, x, y, x, y)))


def _to_pearson_terms(co_ratings: DataFrame) -> DataFrame:
    return co_ratings.withColumns(_pearson_terms(col("x"), col("y"))).select(
        "a", "b", ASIDE, *_SUMS
    )


def total(terms: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate terms per business pair, keeping the term columns so they can be re-aggregated."""
    return terms.groupBy("a", "b", *extra_group_cols).agg(
        *(agg_func(c).alias(c) for c, agg_func in _SUMS.items())
    )


def compute_deferred_terms(pairs: DataFrame, heavy_entries: DataFrame) -> DataFrame:
    """Compute each pair's terms from heavy users with a deferred (`held`) rating of `a` or `b`."""
    raters = heavy_entries.select("business_no", "user_no", "rating", "held", ASIDE)
    rater_counts = materialize(
        count_per_key("business_no", size=raters), "heavy-raters"
    )
    pairs = pairs.select("a", "b")
    with_counts = salted_lookups(
        pairs, a=rater_counts.toDF("a", "a_size"), b=rater_counts.toDF("b", "b_size")
    )
    co_ratings = find_common_members(
        with_counts.dropna().distinct(),
        raters.toDF("a", "user_no", "x", "held_a", "aside_a"),
        raters.toDF("b", "user_no", "y", "held_b", "aside_b"),
        "user_no",
    )
    deferred = co_ratings.filter(col("held_a") | col("held_b"))
    return _to_pearson_terms(
        deferred.withColumn(ASIDE, col("aside_a") | col("aside_b"))
    )
