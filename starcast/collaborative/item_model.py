"""Item-based collaborative filtering: business mean adjusted by a user's ratings of neighbours."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starcast.collaborative.neighbours import (
    SIMILARITY_SCALE,
    DEFAULT_NUM_NEIGHBOURS,
    billionths,
    neighbour_sort_order,
    build_positive_edges,
)
from starcast.collaborative.ratings import CELL, RatingMatrix
from starcast.collaborative.similarity import ASIDE, PearsonSimilarity
from starcast.functions.metrics import rmse
from starcast.operators.frames import aggregate_to_rows
from starcast.operators.intersection import Summary, find_common_members
from starcast.operators.keyed import count_per_key, top_per_key
from starcast.operators.lists import explode_arrays
from starcast.operators.salting import fits_broadcast, build_key_filter, salted_lookup
from starcast.storage.scratch import Store, materialize, materialize_compact
from starcast.storage.versions import Version, VersionedFolder

MAX_WALK = 1024

# Above this ratio of pairs to stored ratings, a batch reads too much of the model for pruning to help.
MAX_PRUNED_SHARE = 0.05


def weighted_deviation(kept: Column | None = None) -> Column:
    """Return the similarity-weighted mean deviation of a user's ratings from neighbour means."""
    weight = col("billionths") if kept is None else when(kept, col("billionths"))
    return F.sum(weight / SIMILARITY_SCALE * col("deviation")) / F.sum(
        weight / SIMILARITY_SCALE
    )


@dataclass(frozen=True)
class ItemModel:
    """Item-based k-NN model: rating matrix, similarities, and bidirectional positive `links`.

    A pair's neighbours are found by scanning its user's ratings. If any user has more than
    `MAX_WALK` ratings, the model also stores `link_counts`, and that user's pairs scan the
    business's links instead when there are fewer of them.
    """

    matrix: RatingMatrix
    similarities: DataFrame
    links: DataFrame
    link_counts: DataFrame | None

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        lazy_similarities: DataFrame,
        store: Store = materialize_compact,
    ) -> ItemModel:
        """Build a model from a rating matrix, materializing its similarities with `store`."""
        similarities = store(lazy_similarities, "similarities")
        links = build_positive_edges(similarities)
        link_counts = None
        if matrix.max_user_n > MAX_WALK:
            link_counts = store(
                count_per_key("business_no", n_links=links), "link_counts"
            )
        return cls(matrix, similarities, links, link_counts)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        similarity: PearsonSimilarity = PearsonSimilarity(),
        store: Store = materialize_compact,
    ) -> ItemModel:
        """Fit the model on ratings, ignoring rows with a missing id or star rating."""
        matrix = RatingMatrix.from_rows(rows, store)
        return cls.of(matrix, similarity.compute(matrix), store)

    @classmethod
    def fit_with_and_without(
        cls,
        rows: DataFrame,
        is_holdout: Column,
        similarity: PearsonSimilarity = PearsonSimilarity(),
    ) -> tuple[ItemModel, ItemModel]:
        """Fit models with and without rows whose ids match `is_holdout`, at the cost of one fit."""
        matrix = RatingMatrix.from_rows(rows, **{ASIDE: is_holdout})
        full_sims, train_sims = similarity.compute_with_and_without(matrix)
        return cls.of(matrix, full_sims), cls.of(matrix.without(col(ASIDE)), train_sims)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ItemModel:
        """Load the model published in `folder`, fitted using that version's `store`."""
        version = VersionedFolder(spark, folder).current()
        similarities = version.read("similarities")
        tables = version.schemas
        links = (
            version.read("links")
            if "links" in tables
            else build_positive_edges(similarities)
        )
        link_counts = version.read("link_counts") if "link_counts" in tables else None
        return cls(RatingMatrix.load(version), similarities, links, link_counts)

    def save_sorted(self, version: Version) -> None:
        """Write the model to a version, sorting tables by the keys that `part_for` filters on."""
        version.write(
            users=self.matrix.users.orderBy("user_id"),
            businesses=self.matrix.businesses.orderBy("business_id"),
            # Each file already covers a contiguous range of users, so no global sort is needed.
            entries=self.matrix.entries.sortWithinPartitions(*CELL),
            similarities=self.similarities,
            links=self.links.orderBy("business_no", "neighbour_no"),
        )
        if self.link_counts is not None:
            version.write(link_counts=self.link_counts.orderBy("business_no"))

    def part_for(self, pairs: DataFrame) -> ItemModel:
        """Prune the model to what the materialized `pairs` need, so small batches score cheaply."""
        if (
            not fits_broadcast(pairs)
            and pairs.count() > MAX_PRUNED_SHARE * self.matrix.n_ratings
        ):
            return self
        users = build_key_filter(pairs, "user_id")(self.matrix.users)
        businesses = build_key_filter(pairs, "business_id")(self.matrix.businesses)
        matrix = replace(self.matrix, users=users, businesses=businesses)
        cells = materialize(matrix.locate(pairs).select(*CELL), "cells")
        filter_by_user, filter_by_business = (
            build_key_filter(cells, key) for key in CELL
        )
        return ItemModel(
            replace(matrix, entries=filter_by_user(matrix.entries)),
            self.similarities,
            filter_by_business(self.links),
            None if self.link_counts is None else filter_by_business(self.link_counts),
        )

    def _locate(self, pairs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Materialize the `keep` columns with matrix indices and the baseline mean, `centre`."""
        baseline = coalesce("business_mean", "user_mean", lit(self.matrix.global_mean))
        new_cols = {"centre": baseline, "_serial": monotonically_increasing_id()}
        indexed = self.matrix.locate(pairs).withColumns(new_cols)
        return materialize_compact(
            indexed.select(*keep, *CELL, "user_n", *new_cols), "pairs"
        )

    def _targets(self, indexed: DataFrame, *extra_cols: str) -> DataFrame:
        """Select each pair's indices and list lengths, as expected by `find_common_members`."""
        n_links = lit(MAX_WALK)
        if self.link_counts is not None:
            indexed = salted_lookup(indexed, self.link_counts, "business_no")
            n_links = greatest("n_links", n_links)
        return indexed.select(*CELL, "user_n", n_links.alias("n_links"), *extra_cols)

    def _summarize(
        self, targets: DataFrame, aggregate: Summary, given: Column, *extra_keys: str
    ) -> DataFrame:
        """Materialize an aggregate of the positively similar businesses each target's user rated.

        `given` is the single column that `aggregate` needs from the user's rating entries.
        """
        downcast = self.matrix.narrow
        neighbour = downcast("business_no").alias("neighbour_no")
        user_ratings = self.matrix.entries.select("user_no", neighbour, given)
        links = self.links.select(
            "business_no", "neighbour_no", "n_common", billionths()
        )
        # In a partial model, links can reference businesses outside the entries' index range.
        links = links.filter(col("neighbour_no") <= self.matrix.last_business_no)
        links = links.withColumn("neighbour_no", downcast("neighbour_no"))
        result = find_common_members(
            targets, user_ratings, links, "neighbour_no", aggregate, extra_keys
        )
        return materialize_compact(result, "neighbourhoods")

    def _with_neighbours(self, indexed: DataFrame, aggregate: Summary) -> DataFrame:
        """Aggregate neighbours once per distinct pair and join the result back to every row."""
        deviation = (col("rating") - col("business_mean")).alias("deviation")
        per_pair = self._summarize(
            self._targets(indexed).distinct(), aggregate, deviation
        )
        return salted_lookup(indexed, per_pair, *CELL)

    def predict(
        self,
        pairs: DataFrame,
        k: int = DEFAULT_NUM_NEIGHBOURS,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add `prediction`, `n_neighbours` and `basis` to every pair.

        Pairs without neighbours fall back to the business, user or global mean, in that order.
        `keep` lists the input columns to return (default: all). Other columns aren't shuffled.
        """

        def aggregate_neighbours(
            neighbours: DataFrame, pair_keys: Sequence[str]
        ) -> DataFrame:
            top_k = _top_k_neighbours(neighbours, pair_keys, k).groupBy(*pair_keys)
            return top_k.agg(
                weighted_deviation().alias("deviation"), count("*").alias("kept")
            )

        keep = pairs.columns if keep is None else keep
        joined = self._with_neighbours(self._locate(pairs, keep), aggregate_neighbours)
        basis = (
            when(isnotnull("kept"), "neighbours")
            .when(isnotnull("business_no"), "business_mean")
            .when(isnotnull("user_no"), "user_mean")
            .otherwise("global_mean")
        )
        return joined.select(
            *keep,
            _baseline_plus_deviation("deviation").alias("prediction"),
            coalesce("kept", lit(0)).cast("int").alias("n_neighbours"),
            basis.alias("basis"),
        )

    def explain(
        self,
        pairs: DataFrame,
        k: int = DEFAULT_NUM_NEIGHBOURS,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return one row per pair and top-k neighbour, with its `weight` in the prediction.

        See `predict` for `keep`. Neighbours are computed separately for duplicate pairs to avoid
        joining the large result back to the input.
        """
        keep = pairs.columns if keep is None else keep
        array_cols = ["neighbour_no", "billionths", "rating"]

        def collect_neighbours(
            neighbours: DataFrame, pair_keys: Sequence[str]
        ) -> DataFrame:
            sorted_neighbours = sort_array(collect_list(struct("rank_no", *array_cols)))
            top_k = _top_k_neighbours(neighbours, pair_keys, k).groupBy(*pair_keys)
            return top_k.agg(
                F.sum("billionths").alias("total"),
                *(first(name).alias(name) for name in keep),
                *(sorted_neighbours[name].alias(name) for name in array_cols),
            )

        targets = self._targets(self._locate(pairs, keep), "_serial", *keep)
        neighbour_lists = self._summarize(
            targets, collect_neighbours, col("rating"), "_serial"
        )
        exploded = explode_arrays(neighbour_lists, array_cols, "place")
        exploded = exploded.withColumn(
            "neighbour_no", col("neighbour_no").cast("bigint")
        )
        # Join neighbour means last, along with the ids, to avoid carrying them through every stage.
        businesses = self.matrix.businesses.select(
            "business_no", "business_id", "business_mean"
        )
        neighbour_lookup = businesses.toDF(
            "neighbour_no", "neighbour_id", "neighbour_mean"
        )
        keys = exploded.select("_serial", "neighbour_no")
        return salted_lookup(
            exploded, neighbour_lookup, "neighbour_no", sample_from=keys
        ).select(
            *keep,
            (col("place") + 1).alias("rank_no"),
            "neighbour_id",
            (col("billionths") / SIMILARITY_SCALE).alias("similarity"),
            "rating",
            "neighbour_mean",
            (col("billionths") / col("total")).alias("weight"),
        )

    def sweep(
        self, ratings: DataFrame, ks: Sequence[int], min_commons: Sequence[int]
    ) -> DataFrame:
        """Compute RMSE and coverage on `ratings` for every combination of `k` and `min_common`.

        Neighbours are looked up once and ranked under each `min_common` threshold they meet. Each
        `k` uses a prefix of that ranking.
        """
        labelled = self._locate(ratings.dropna(subset="stars"), ["stars"])
        grid = {
            f"k{k}_min{min_common}": (k, min_common)
            for k, min_common in product(ks, min_commons)
        }
        deviations = {
            name: weighted_deviation(
                (col("rank_no") <= k) & (col("min_common") == min_common)
            )
            for name, (k, min_common) in grid.items()
        }

        def aggregate_neighbours(
            neighbours: DataFrame, pair_keys: Sequence[str]
        ) -> DataFrame:
            candidates = neighbours.withColumn(
                "min_common", explode(lit(list(min_commons)))
            )
            eligible = candidates.filter(col("n_common") >= col("min_common"))
            ranked = _top_k_neighbours(eligible, [*pair_keys, "min_common"], max(ks))
            # Most settings give a pair the same value; an array keeps them adjacent for compression.
            return ranked.groupBy(*pair_keys).agg(
                array(*deviations.values()).alias("deviations")
            )

        predictions = (
            self._with_neighbours(labelled, aggregate_neighbours)
            .dropna(subset="centre")
            .withColumns({name: get("deviations", i) for i, name in enumerate(grid)})
            .withColumns(
                {f"{name}_prediction": _baseline_plus_deviation(name) for name in grid}
            )
        )
        metrics = (
            {
                "k": lit(k),
                "min_common": lit(min_common),
                "n": count("*"),
                "n_covered": count(name),
                "rmse": rmse(f"{name}_prediction"),
            }
            for name, (k, min_common) in grid.items()
        )
        return aggregate_to_rows(predictions, metrics)


def _top_k_neighbours(
    neighbours: DataFrame, pair_keys: Sequence[str], k: int
) -> DataFrame:
    return top_per_key(neighbours, pair_keys, neighbour_sort_order("billionths"), k)


def _baseline_plus_deviation(deviation_col: str) -> Column:
    return col("centre") + coalesce(deviation_col, lit(0.0))
