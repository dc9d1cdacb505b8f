"""Top-k nearest neighbours of each business by similarity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    concat,
    desc,
    floor,
    getbit,
    inline,
    lit,
    pmod,
    repeat,
    rint,
    struct,
    substring,
    when,
    xxhash64,
)

from starcast.collaborative.ratings import RatingMatrix
from starcast.collaborative.similarity import (
    BUCKET,
    PearsonSimilarity,
    compute_deferred_terms,
    listed,
    compute_intra_list_terms,
)
from starcast.operators.keyed import lookup, top_per_key
from starcast.operators.lists import estimate_task_count
from starcast.operators.numbering import number_partitions
from starcast.operators.salting import salted_lookup
from starcast.storage.scratch import materialize

DEFAULT_NUM_NEIGHBOURS = 20
SIGNATURE_BITS = 32
SIMILARITY_SCALE = 1e9

# Sized so that the ids in a task's neighbour lists fit in a Parquet dictionary.
LISTS_PER_TASK = 10_000


def build_positive_edges(similarities: DataFrame) -> DataFrame:
    """Return positive similarities as `business_no` to `neighbour_no` edges, in both directions."""
    directions = (
        struct(col(source).alias("business_no"), col(target).alias("neighbour_no"))
        for source, target in [("a", "b"), ("b", "a")]
    )
    positive = similarities.filter(col("similarity") > 0)
    return positive.select(inline(array(*directions)), "n_common", "similarity")


def billionths() -> Column:
    """Encode `similarity` as a fixed-point integer, keeping nine decimals in half the bytes."""
    return rint(col("similarity") * SIMILARITY_SCALE).cast("int").alias("billionths")


def neighbour_sort_order(similarity_col: str = "similarity") -> list[Column]:
    """Return a deterministic sort order: descending similarity, with ties broken by id."""
    return [desc(similarity_col), asc("neighbour_no")]


def nearest(similarities: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS) -> DataFrame:
    """Return the `k` most similar businesses for each business, ranked by `rank_no`."""
    return top_per_key(
        build_positive_edges(similarities), ["business_no"], neighbour_sort_order(), k
    )


def with_neighbour_ids(neighbours: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Replace the surrogate keys in neighbour lists with `business_id` and `neighbour_id`.

    Lists in the same cluster (`district`) share a small set of ids. Co-locating them means each id
    is fetched and stored roughly once.
    """
    clusters = matrix.districts()
    num_tasks = estimate_task_count(
        neighbours.sparkSession, clusters.count(), LISTS_PER_TASK
    )
    partitioned = lookup(neighbours, clusters, "business_no").repartition(
        num_tasks, "district"
    )
    neighbours = partitioned.sortWithinPartitions(
        "district", "business_no", "rank_no"
    ).drop("district")
    with_ids = matrix.with_business_ids(
        neighbours, business_id="business_no", neighbour_id="neighbour_no"
    )
    return with_ids.select(
        "business_id", "rank_no", "neighbour_id", "n_common", "similarity"
    )


@dataclass(frozen=True)
class ApproximateNeighbours:
    """Approximate nearest neighbour search for data where heavy users dominate the cost.

    Candidate pairs are generated within buckets of at most `bucket_size` ratings per user, which
    bounds the number of candidates per rating. A light user has one bucket. A heavy user's
    businesses are sorted by SimHash (Charikar, 2002), so that similar ones share a bucket.
    Exact similarities are then computed for the candidates over all users.
    """

    k: int = DEFAULT_NUM_NEIGHBOURS
    bucket_size: int = 64
    similarity: PearsonSimilarity = PearsonSimilarity()

    def find(self, matrix: RatingMatrix) -> DataFrame:
        """Return approximate neighbours with exact similarities, in the schema of `nearest`."""
        return nearest(self.candidate_similarities(matrix), self.k)

    def candidate_similarities(self, matrix: RatingMatrix) -> DataFrame:
        """Compute exact similarities for the pairs that share a bucket for at least one user."""
        entries = self.similarity.entries(matrix)
        needs_split = col("user_n") > self.bucket_size
        split_entries = self._bucketed(
            entries.filter(needs_split), matrix.users.filter(needs_split)
        )
        bucketed = (
            entries.filter(~needs_split)
            .withColumn(BUCKET, lit(0))
            .unionByName(split_entries)
        )
        # Up to `block_size` ratings, summing all of a user's terms is cheaper than looking some up.
        complete_sums, partial_sums = self.similarity.light_sums(
            matrix, bucketed, BUCKET
        )
        is_deferred = col("user_n") > self.similarity.block_size
        candidates = compute_intra_list_terms(
            listed(bucketed.filter(is_deferred), "user_no", BUCKET)
        ).select("a", "b")
        candidates = candidates.union(partial_sums.filter("proposed").select("a", "b"))
        candidates = materialize(candidates.distinct(), "proposed")
        deferred_terms = compute_deferred_terms(
            candidates, entries.filter(is_deferred).withColumn("held", lit(True))
        )
        terms = (
            partial_sums.drop("proposed")
            .join(candidates, ["a", "b"], "semi")
            .unionByName(deferred_terms)
        )
        light_similarities = self.similarity.correlate_sums(
            complete_sums.filter("proposed")
        )
        return light_similarities.unionByName(self.similarity.correlate(terms))

    def _bucketed(self, heavy_entries: DataFrame, users: DataFrame) -> DataFrame:
        """Bucket heavy users' entries by SimHash signature, rotated by a per-user offset."""
        user_hashes = materialize(
            users.select("user_no", xxhash64("user_id").alias("draw")), "draws"
        )
        heavy_entries = salted_lookup(heavy_entries, user_hashes, "user_no")
        # Each bit records whether a random half of the users rates the business above its mean.
        sample_masks = (getbit("draw", lit(bit)) == 1 for bit in range(SIGNATURE_BITS))
        above_mean = (
            avg(when(mask, col("rating"))) > avg("rating") for mask in sample_masks
        )
        bits = concat(*(when(is_above, "1").otherwise("0") for is_above in above_mean))
        signatures = materialize(
            heavy_entries.groupBy("business_no").agg(bits.alias("bits")), "simhash"
        )
        first_bit = pmod("draw", lit(SIGNATURE_BITS)) + 1
        rotated_signature = substring(repeat("bits", 2), first_bit, SIGNATURE_BITS)
        with_signatures = salted_lookup(heavy_entries, signatures, "business_no")
        sorted_entries = with_signatures.orderBy(
            "draw", rotated_signature, "business_no"
        ).drop("draw", "bits")
        bucket = floor(col("place") / self.bucket_size)
        numbered = number_partitions(sorted_entries, "place", start=0)
        return numbered.withColumn(BUCKET, bucket).drop("place")
