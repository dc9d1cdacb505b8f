"""Sparse user-by-business rating matrix."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcast.collaborative.districts import cluster_businesses
from starcast.concurrency import map_concurrently, run_concurrently
from starcast.functions.numbers import floor_power_of_two
from starcast.operators.keyed import sum_per_key, lookup
from starcast.operators.numbering import compact_monotonic_ids
from starcast.operators.runs import batched_lookup
from starcast.operators.salting import (
    ROWS_PER_SALT,
    HotKeys,
    fits_broadcast,
    salted_lookups,
)
from starcast.sources.ratings import PAIR, is_usable
from starcast.storage.scratch import (
    Store,
    materialize,
    materialize_compact,
    scratch_folder,
)
from starcast.storage.versions import Version

SIDES = ("user", "business")
CELL = ("user_no", "business_no")


def aggregate_pair_totals(rows: DataFrame) -> DataFrame:
    """Aggregate valid rows into `n_rows` and `total` stars per pair, in batch or streaming mode."""
    totals = count("*").alias("n_rows"), F.sum("stars").alias("total")
    return rows.filter(is_usable()).groupBy(*PAIR).agg(*totals)


def average_pair_ratings(totals: DataFrame, *kept: str) -> DataFrame:
    """Compute the mean `rating` of each user-business pair, passing through the `kept` columns."""
    return totals.select(*PAIR, *kept, (col("total") / col("n_rows")).alias("rating"))


def compute_entity_means(ratings: DataFrame, side: str, by: str = "id") -> DataFrame:
    """Compute the rating count (`{side}_n`) and mean (`{side}_mean`) per `user` or `business`."""
    return ratings.groupBy(f"{side}_{by}").agg(
        count("*").alias(f"{side}_n"), avg("rating").alias(f"{side}_mean")
    )


@dataclass(frozen=True)
class RatingMatrix:
    """Averaged ratings, materialized as a fact table and two dimension tables.

    `users` and `businesses` hold each id's rating count, mean and surrogate key. Business keys
    increase with the id, so both break ties the same way. `entries` holds each `rating` keyed by
    `user_no` and `business_no`, along with `user_n`, `business_n` and `business_mean`. Large
    shuffles therefore use 8-byte keys, and ids are only joined back onto the results.
    """

    entries: DataFrame
    users: DataFrame
    businesses: DataFrame
    n_ratings: int
    global_mean: float | None
    max_user_n: int
    _districts: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def from_rows(
        cls, rows: DataFrame, store: Store = materialize_compact, **extra_cols: Column
    ) -> RatingMatrix:
        """Build the matrix from rating rows, which may contain duplicate user-business pairs.

        `extra_cols` are additional entry columns derived from the ids.
        """
        valid_rows = rows.filter(is_usable()).select(*PAIR, "stars")
        hot_users, hot_businesses = _find_hot_keys(valid_rows)
        # Hot pairs must be pre-aggregated before the shuffle, and only hot businesses have them.
        hot_rows, other_rows = hot_businesses.split(valid_rows)
        totals = aggregate_pair_totals(hot_rows).union(
            other_rows.select(*PAIR, lit(1), "stars")
        )
        salt = hot_businesses.salt
        ratings = average_pair_ratings(
            sum_per_key(
                [*PAIR, *salt], _range_partition_by_business(totals, hot_businesses)
            ),
            *salt,
        )
        return cls._of(
            ratings.withColumns(extra_cols), hot_users, hot_businesses, store
        )

    @classmethod
    def from_ratings(
        cls, ratings: DataFrame, store: Store = materialize_compact
    ) -> RatingMatrix:
        """Build the matrix from materialized, averaged ratings. Extra columns stay in `entries`."""
        hot_users, hot_businesses = _find_hot_keys(ratings)
        return cls._of(
            _range_partition_by_business(ratings, hot_businesses),
            hot_users,
            hot_businesses,
            store,
        )

    @classmethod
    def _of(
        cls,
        by_business: DataFrame,
        hot_users: HotKeys,
        hot_businesses: HotKeys,
        store: Store,
    ) -> RatingMatrix:
        """Build the matrix, assigning surrogate keys within partitions to avoid id lookups."""
        ratings = _assign_surrogate_keys(by_business, "business", hot_businesses)
        by_user = hot_users.deal(ratings, ["business_no"]).repartition(
            "user_id", *hot_users.salt
        )
        keyed_ratings = materialize_compact(
            _assign_surrogate_keys(by_user, "user", hot_users), "by-user"
        )
        keyed_ratings, business_dim = _extract_dimension(
            keyed_ratings, "business", hot_businesses
        )
        entries, user_dim = _extract_dimension(keyed_ratings, "user", hot_users)
        *tables, summary = run_concurrently(
            entries.sparkSession,
            # The entries are already backed by a scratch table.
            lambda: (
                entries if store is materialize_compact else store(entries, "entries")
            ),
            lambda: store(user_dim, "users"),
            lambda: store(business_dim.orderBy("business_no"), "businesses"),
            lambda: _summarize(user_dim),
        )
        return cls(*tables, *summary)

    @classmethod
    def load(cls, version: Version) -> RatingMatrix:
        """Read a matrix that was built with `version.store`."""
        entries, users, businesses = map(
            version.read, ("entries", "users", "businesses")
        )
        return cls(entries, users, businesses, *_summarize(users))

    @cached_property
    def last_business_no(self) -> int:
        """The maximum business surrogate key."""
        return self.entries.agg(F.max("business_no")).first()[0] or 0

    def districts(self) -> DataFrame:
        """Return the result of `cluster_businesses`, cached per scratch folder."""
        folder = scratch_folder(self.entries.sparkSession)
        if folder not in self._districts:
            self._districts[folder] = cluster_businesses(
                self.entries, self.businesses, self.n_ratings
            )
        return self._districts[folder]

    def narrow(self, key_col: str) -> Column:
        """Downcast business keys to 4-byte integers if all fit, to shrink shuffled arrays."""
        return col(key_col).cast("int" if self.last_business_no < 2**31 else "bigint")

    def locate(self, pairs: DataFrame) -> DataFrame:
        """Add the surrogate key, count and mean of each user and business; null if unknown."""
        return salted_lookups(pairs, business_id=self.businesses, user_id=self.users)

    def without(self, is_excluded: Column) -> RatingMatrix:
        """Return a matrix without the excluded entries, with recomputed stats and the same keys."""
        remaining = self.entries.filter(~is_excluded).select(*CELL, "rating")

        def rebuild_dimension(side: str, dimension: DataFrame) -> DataFrame:
            ids = dimension.select(f"{side}_no", f"{side}_id")
            return materialize(
                compute_entity_means(remaining, side, by="no").join(ids, f"{side}_no"),
                side,
            )

        users = rebuild_dimension("user", self.users)
        businesses = rebuild_dimension("business", self.businesses)
        enriched = salted_lookups(remaining, business_no=businesses, user_no=users)
        entries = materialize(enriched.drop(*PAIR, "user_mean"), "entries")
        return RatingMatrix(entries, users, businesses, *_summarize(users))

    def with_business_ids(self, rows: DataFrame, **key_cols: str) -> DataFrame:
        """Replace business surrogate keys with ids. `key_cols` maps output names to key columns."""
        ids = self.businesses.select("business_no", "business_id")
        if not fits_broadcast(ids):
            return batched_lookup(rows, ids, **key_cols)
        return _replace_with_surrogate_keys(
            rows,
            {
                key_col: ids.toDF(key_col, id_col)
                for id_col, key_col in key_cols.items()
            },
        )

    def with_pair_ids(self, rows: DataFrame) -> DataFrame:
        """Replace `user_no` and `business_no` with the original ids."""
        sides = zip(CELL, PAIR, (self.users, self.businesses))
        return _replace_with_surrogate_keys(
            rows,
            {
                key_col: table.select(key_col, id_col)
                for key_col, id_col, table in sides
            },
        )


def _find_hot_keys(rows: DataFrame) -> list[HotKeys]:
    """Detect hot user ids and hot business ids by sampling."""
    return map_concurrently(
        rows.sparkSession, lambda key: HotKeys.sampled(rows, [key], ROWS_PER_SALT), PAIR
    )


def _range_partition_by_business(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Range-partition by business id and salt, so that surrogate keys increase with the id."""
    return hot_keys.deal(rows, ["user_id"]).repartitionByRange(
        "business_id", *hot_keys.salt
    )


def _assign_surrogate_keys(
    ratings: DataFrame, side: str, hot_keys: HotKeys
) -> DataFrame:
    """Add the surrogate key, count and total for `side`. Only a group's first row keeps the id.

    The ratings must be partitioned by that id and its salt, so a hot id gets one key per salt.
    Groups and their ratings are sorted to keep task retries deterministic.
    """
    id_col = f"{side}_id"
    group_cols = [f"{side}_id", *hot_keys.salt]
    payload = struct(*(name for name in ratings.columns if name not in group_cols))
    groups = ratings.groupBy(*group_cols).agg(
        sort_array(collect_list(payload)).alias("rows")
    )
    entity_cols = {
        f"{side}_no": monotonically_increasing_id(),
        f"{side}_n": size("rows").cast("bigint"),
        f"{side}_total": aggregate("rows.rating", lit(0.0), lambda acc, x: acc + x),
    }
    keyed_groups = groups.sortWithinPartitions(*group_cols).withColumns(entity_cols)
    rows = keyed_groups.select(
        id_col, *entity_cols, posexplode("rows").alias("place", "row")
    )
    return rows.select(
        when(col("place") == 0, col(id_col)).alias(id_col), *entity_cols, "row.*"
    )


def _extract_dimension(
    keyed_ratings: DataFrame, side: str, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split materialized `_assign_surrogate_keys` output into entries and the `side` dimension.

    The salted groups of each hot id are merged, and their combined key and stats are broadcast.
    """
    id_col, count_col, total_col, key_col = (
        f"{side}_{suffix}" for suffix in ("id", "n", "total", "no")
    )
    keyed_ratings = compact_monotonic_ids(keyed_ratings, key_col)
    agg_funcs = {count_col: F.sum, total_col: F.sum, key_col: F.min}
    salted_groups, dimension = hot_keys.split(
        keyed_ratings.dropna(subset=id_col).select(id_col, *agg_funcs)
    )
    if hot_keys.salt:
        id_window = Window.partitionBy(id_col)
        totals = (
            agg_func(c).over(id_window).alias(f"_all_{c}")
            for c, agg_func in agg_funcs.items()
        )
        merged = materialize(
            salted_groups.select(key_col, id_col, *totals), f"hot-{side}"
        )
        dimension = dimension.union(
            merged.filter(col(key_col) == col(f"_all_{key_col}")).drop(key_col)
        )
        merged_cols = {c: coalesce(f"_all_{c}", c) for c in agg_funcs}
        joined = lookup(keyed_ratings, broadcast(merged.drop(id_col)), key_col)
        keyed_ratings = joined.withColumns(merged_cols).select(keyed_ratings.columns)
    mean_rating = (col(total_col) / col(count_col)).alias(f"{side}_mean")
    entries = keyed_ratings.select("*", mean_rating).drop(
        id_col, total_col, "user_mean"
    )
    return entries, dimension.select(id_col, count_col, mean_rating, key_col)


def _replace_with_surrogate_keys(
    rows: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    if not all(map(fits_broadcast, dimensions.values())):
        # Hot key detection rescans the rows, so materialize them to avoid recomputation.
        rows = materialize_compact(rows, "numbered")
    return salted_lookups(rows, **dimensions).drop(*dimensions)


def _summarize(users: DataFrame) -> tuple[int, float | None, int]:
    """Return the total rating count, the global mean and the maximum rating count per user."""
    user_n = col("user_n")
    global_mean = F.sum(user_n * col("user_mean")) / F.sum(user_n)
    n_ratings, mean, max_user_n = users.agg(
        F.sum(user_n), global_mean, F.max(user_n)
    ).first()
    return n_ratings or 0, mean, max_user_n or 0


def compute_degree_distribution(ratings: DataFrame, side: str) -> DataFrame:
    """Bucket users or businesses by rating count in powers of two: 1, 2-3, 4-7 and so on.

    `n_pairs` counts the pairs of ratings that share an id, which is the pairwise comparison cost.
    """
    degree = col(f"{side}_n")
    return (
        compute_entity_means(ratings, side)
        .groupBy(floor_power_of_two(degree).alias("degree_from"))
        .agg(
            count("*").alias("n_ids"),
            F.max(degree).alias("max_degree"),
            F.sum(degree).alias("n_ratings"),
            F.sum(shiftright(degree * (degree - 1), 1)).alias("n_pairs"),
        )
    )


def estimate_distinct_raters(rows: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Return each business's exact `n_rows` and distinct users (`approx_raters`, about 1% error).

    The HyperLogLog sketches merge before the shuffle and stay tiny for businesses with few users.
    """
    sketch = hll_sketch_agg(xxhash64("user_id"), log2_buckets)
    return (
        rows.filter(is_usable())
        .groupBy("business_id")
        .agg(
            count("*").alias("n_rows"),
            least(hll_sketch_estimate(sketch), count("*")).alias("approx_raters"),
        )
    )
