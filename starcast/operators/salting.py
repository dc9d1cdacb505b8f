"""Key salting for skewed data. The salt count scales with key size, so small keys get one salt."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starcast.operators.keyed import lookup
from starcast.storage.scratch import materialize

ROWS_PER_SALT = 50_000
SAMPLES_PER_SALT = 50

# Any key beyond this limit holds under 0.01% of the rows and doesn't benefit from salting.
MAX_HOT_KEYS = 10_000
MAX_PUSHED_KEYS = 1000


def salt_count(size_col: str, rows_per_salt: int) -> Column:
    """Return the number of salts for a key whose row count is in `size_col`."""
    return ceil(col(size_col) / rows_per_salt)


def hash_salt(hash_cols: Sequence[str], size_col: str, rows_per_salt: int) -> Column:
    """Return a row's salt, derived from a hash so that it is deterministic across task retries."""
    return pmod(xxhash64(*hash_cols), salt_count(size_col, rows_per_salt))


def explode_salts(size_col: str, rows_per_salt: int) -> Column:
    """Return a generator expression that replicates a row for each salt of its key."""
    return explode(
        sequence(lit(0).cast("bigint"), salt_count(size_col, rows_per_salt) - 1)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's file size is within the broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes (`_tag`) and sizes (`_size`) of any keys that need salting."""

    tag: Column
    sizes: DataFrame | None
    rows_per_salt: int

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], size_expr: Column, rows_per_salt: int
    ) -> HotKeys:
        """Find the keys for which the aggregate `size_expr` exceeds `rows_per_salt`."""
        typed_keys = (col(key).cast(rows.schema[key].dataType) for key in keys)
        key_hash = xxhash64(*typed_keys).alias("_tag")
        hot_df = (
            rows.groupBy(key_hash)
            .agg(size_expr.alias("_size"))
            .filter(col("_size") > rows_per_salt)
        )
        top_df = materialize(
            hot_df.orderBy(desc("_size")).limit(MAX_HOT_KEYS), "hot-keys"
        )
        return cls(
            key_hash, None if top_df.isEmpty() else broadcast(top_df), rows_per_salt
        )

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_salt: int
    ) -> HotKeys:
        """Estimate from a sample which keys have more than `rows_per_salt` rows."""
        fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
        return cls.find(
            rows.sample(fraction, seed=0), keys, count("*") / fraction, rows_per_salt
        )

    @property
    def salt(self) -> list[str]:
        """The salt columns added by `deal`; empty if there are no hot keys."""
        return [] if self.sizes is None else ["_salt"]

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.sizes is None:
            return rows
        with_sizes = lookup(rows.select("*", self.tag), self.sizes, "_tag").fillna(
            1, "_size"
        )
        return with_sizes.select(*rows.columns, salt.alias("_salt"))

    def deal(self, rows: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts. Equal `hash_cols` values get the same salt."""
        return self._salted(rows, hash_salt(hash_cols, "_size", self.rows_per_salt))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row for every salt of its key."""
        return self._salted(table, explode_salts("_size", self.rows_per_salt))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into hot-key rows and all remaining rows."""
        if self.sizes is None:
            return rows.limit(0), rows
        hashed_df = rows.select("*", self.tag)
        hot_df, non_hot_df = (
            hashed_df.join(self.sizes, "_tag", how) for how in ("semi", "anti")
        )
        return hot_df.drop("_tag"), non_hot_df.drop("_tag")

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        how: str,
        hash_cols: Sequence[str],
    ) -> DataFrame:
        """Perform a salted join, salting `rows` and replicating `table` rows for each salt."""
        joined_df = self.deal(rows, hash_cols).join(
            self.repeat(table), [*on, *self.salt], how
        )
        return joined_df.drop("_salt")


def salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    *keys: str,
    sample_from: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a `lookup` that tolerates skew on any join key, including null.

    A materialized dimension is broadcast if it is small enough. Otherwise, hot keys are detected
    by sampling and then salted. The sample affects only partitioning; use `sample_from` to supply
    a cheaper DataFrame with the same keys.
    """
    if fits_broadcast(dimension):
        return lookup(rows, broadcast(dimension), *keys)
    if rows.isStreaming:
        return lookup(rows, dimension, *keys)
    source = rows if sample_from is None else sample_from
    hot_keys = HotKeys.sampled(source, keys, rows_per_salt)
    value_cols = [name for name in dimension.columns if name not in keys]
    return hot_keys.join(rows, dimension, keys, "left", source.columns).select(
        *rows.columns, *value_cols
    )


def salted_lookups(rows: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left join several materialized dimensions, using each keyword name as the join key."""
    result = rows
    for key, dimension in dimensions.items():
        result = salted_lookup(result, dimension, key, sample_from=rows)
    return result


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by `keys`, which must be materialized and distinct."""
    joined_df = salted_lookup(
        rows, keys.withColumn("_listed", lit(True)), *keys.columns
    )
    is_matched = col("_listed").isNotNull()
    return joined_df.filter(is_matched).drop("_listed"), joined_df.filter(
        ~is_matched
    ).drop("_listed")


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a best-effort filter that prunes a large table to the keys in a materialized batch.

    Small key sets are pushed down to the scan, which skips most of a table sorted by that key.
    Larger sets use a broadcast semi join if the batch fits. Otherwise the filter is a no-op, since
    a batch that large justifies shuffling the whole table.
    """
    keys_df = batch.select(key).dropna().distinct()
    if len(key_rows := keys_df.take(MAX_PUSHED_KEYS + 1)) <= MAX_PUSHED_KEYS:
        predicate = col(key).isin([value for (value,) in key_rows])
        return lambda table: table.filter(predicate)
    if fits_broadcast(batch):
        return lambda table: table.join(broadcast(keys_df), key, "semi").select(
            *table.columns
        )
    return lambda table: table
