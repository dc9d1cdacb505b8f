"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

A cluster is a connected component of the pairs that share a band and meet the similarity threshold.
A bucket's pairs are never enumerated, yet no pair that could change a cluster is skipped:

1. Texts with identical shingles are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot, the member with the most collisions
   across all buckets. This connects most of any large cluster in linear time.
3. A bucket is resolved if all its non-pivot members are then in one cluster. Unresolved buckets are
   pruned of members whose unique shingles rule out any match. The rest are compared in tiles (block
   pairs) of bounded size, each of which emits only the edges needed to connect its clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.llm import arrays
from starcast.llm.components import connected_components
from starcast.llm.corpus import (
    prepare_for_python_udf,
    deduplicate_by_id,
    texts,
    without,
)
from starcast.llm.hashing import GOLDEN_RATIO_64, mix64
from starcast.llm.shingles import TOLERANCE, Shingles
from starcast.operators.keyed import lookup
from starcast.operators.salting import HotKeys, salted_lookup
from starcast.storage.scratch import (
    materialize,
    materialize_result,
    eager_shuffle_cleanup,
)

# Each text counts as at least this many bytes, which also bounds the number of texts per tile.
MIN_LOAD = 2048
TILES_PER_SALT = 64


@dataclass(frozen=True)
class NearDedup:
    """Clusters texts whose `shingle_words`-word shingles have a similarity of at least `threshold`.

    A pair with similarity s shares no band with probability `(1 - s ** band_slots) ** bands`: by
    default 3 in a million at the threshold. `block_bytes` is the target text size of a block (half
    a tile); it affects performance only, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 5
    block_bytes: int = 1 << 18

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id`, its cluster (`class_id`) and a `kept` flag for the representative.

        The cluster id is its smallest `doc_id`. Case and whitespace are ignored, so null, empty
        and blank texts form one cluster. Texts shorter than a shingle only match identical texts,
        and long texts are not truncated. Null and duplicate ids are handled as in
        `deduplicate_by_id`, other columns are ignored, and empty input yields empty output.
        """
        corpus = texts(deduplicate_by_id(docs))
        with eager_shuffle_cleanup(docs.sparkSession):
            schema = "doc_id bigint, content binary, buckets array<bigint>"
            sketches = materialize(
                prepare_for_python_udf(corpus).mapInArrow(self._sketch, schema),
                "sketches",
            )
            distinct_sketches = sketches.groupBy("content").agg(
                F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
            )
            distinct_sketches = materialize(distinct_sketches, "distinct-sketches")
            clusters = materialize_result(
                docs.sparkSession,
                lambda: self._link(_find_candidates(distinct_sketches, corpus)),
                "links",
            )
            cluster_by_content = _with_class_id(distinct_sketches, clusters).select(
                "content", "class_id"
            )
            cluster_by_content = materialize(cluster_by_content, "near-classes")
        is_representative = (col("doc_id") == col("class_id")).alias("kept")
        members = salted_lookup(sketches.drop("buckets"), cluster_by_content, "content")
        return members.select("doc_id", "class_id", is_representative)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the representative document of each cluster, with all its columns."""
        return without(docs, lambda: self.classes(docs).filter("NOT kept"))

    def _link(self, candidates: DataFrame) -> DataFrame:
        """Return the `class_id` of each candidate that is connected to one with a smaller id."""
        load = greatest(octet_length("text"), lit(MIN_LOAD)).alias("load")
        members = candidates.select("doc_id", "meetings", load, "buckets").select(
            "doc_id", "meetings", "load", explode("buckets").alias("bucket")
        )
        pivot = min_by("doc_id", struct(-col("meetings"), "doc_id")).alias("pivot")
        pivots = materialize(members.groupBy("bucket").agg(pivot), "pivots")
        non_pivots = salted_lookup(members, pivots, "bucket").filter("doc_id != pivot")
        non_pivots = materialize(non_pivots.drop("meetings"), "followers")

        doc_texts = candidates.select("doc_id", "text")
        pairs = non_pivots.select("doc_id", "pivot").distinct()
        pairs = salted_lookup(pairs, doc_texts.toDF("pivot", "pivot_text"), "pivot")
        pairs = pairs.join(doc_texts, "doc_id")
        verified = pairs.mapInArrow(self._verify, "doc_id bigint, pivot bigint")
        clusters = connected_components(verified)

        unresolved = _find_unresolved_members(_with_class_id(non_pivots, clusters))
        if unresolved.isEmpty():
            return clusters
        unresolved = _find_unresolved_members(self._linkable(unresolved, doc_texts))
        edges = self._tiles(unresolved, doc_texts).mapInArrow(
            self._connect, "a bigint, b bigint"
        )
        edges = materialize(edges, "tile-links")
        return (
            clusters if edges.isEmpty() else connected_components(clusters.union(edges))
        )

    def _linkable(self, members: DataFrame, doc_texts: DataFrame) -> DataFrame:
        """Return the members with enough shared shingles to possibly match another in their bucket.

        This prunes, in linear time, texts that collide only on boilerplate or that have too many
        unique edits relative to a common source. It uses the upper bound from `similarity_bounds`,
        assuming the largest possible overlap between the member and any other in the bucket.
        """
        shingles = doc_texts.join(members, "doc_id", "left_semi").mapInArrow(
            self._list_shingles, "doc_id bigint, shingle bigint, weight double"
        )
        shingles = materialize(shingles, "shingles")
        unique_shingles = (
            shingles.groupBy("shingle")
            .agg(
                count("*").alias("texts"),
                *(F.min(c).alias(c) for c in ("doc_id", "weight")),
            )
            .filter("texts = 1")
        )

        def aggregate_by_doc(df: DataFrame, *names: str) -> DataFrame:
            return (
                df.groupBy("doc_id")
                .agg(count("*"), F.sum("weight"))
                .toDF("doc_id", *names)
            )

        totals = aggregate_by_doc(shingles, "n", "weight")
        unique_totals = aggregate_by_doc(unique_shingles, "n_own", "own_weight")
        doc_stats = lookup(totals, unique_totals, "doc_id").fillna(0)
        member_stats = materialize(members.join(doc_stats, "doc_id"), "sized-members")
        bucket_stats = member_stats.groupBy("bucket").agg(
            F.min("weight").alias("least_weight"),
            F.max(1 - col("n") / col("weight")).alias("most_repetition"),
        )
        overlap = 1 - col("own_weight") / col("weight")
        other_overlap = (col("n") - col("n_own")) / col("least_weight") + col(
            "most_repetition"
        )
        other_overlap = least(other_overlap, lit(1.0))
        upper_bound = try_divide(
            overlap * other_overlap, overlap + other_overlap - overlap * other_overlap
        )
        with_bucket_stats = salted_lookup(
            member_stats, materialize(bucket_stats, "partners"), "bucket"
        )
        linkable = with_bucket_stats.filter(upper_bound >= self.threshold - TOLERANCE)
        return materialize(linkable.select(members.columns), "linkable-members")

    def _tiles(self, members: DataFrame, doc_texts: DataFrame) -> DataFrame:
        """Return the combined `members` of each pair of blocks in a bucket.

        Pairs with both blocks in the bucket's largest cluster are skipped. Every block is shuffled
        once; blocks outside the largest cluster are shuffled once more per salt.
        """
        n_other_blocks = ceil(
            (col("bucket_load") - col("main_load")) / self.block_bytes
        )
        n_main_blocks = ceil(col("main_load") / self.block_bytes)
        in_main_cluster = col("class_id") == col("main_class")
        doc_hash = xxhash64("doc_id")
        block_id = when(
            in_main_cluster, n_other_blocks + pmod(doc_hash, n_main_blocks)
        ).otherwise(pmod(doc_hash, n_other_blocks))
        blocks = (
            members.join(doc_texts, "doc_id")
            .groupBy("bucket", block_id.alias("block"), n_other_blocks.alias("n_open"))
            .agg(collect_list(struct("class_id", "text")).alias("members"))
        )
        blocks = materialize(blocks, "blocks")
        other_blocks = (
            blocks.filter("block < n_open")
            .drop("n_open")
            .toDF("bucket", "partner", "others")
        )
        n_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # More salts than blocks or shuffle partitions would needlessly replicate the right side.
        join_cost = least(
            F.sum("n_open"), least(count("*"), lit(n_partitions)) * TILES_PER_SALT
        )
        hot_keys = HotKeys.find(blocks, ["bucket"], join_cost, TILES_PER_SALT)
        tiles = hot_keys.join(
            blocks, other_blocks, ["bucket"], "inner", ["block"]
        ).filter("partner < block")
        return tiles.select(concat("members", "others").alias("members"))

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a digest of each text's weighted shingles and the LSH bucket of each band."""
        for block in arrays.blocks(batches):
            shingles = Shingles.of(block["text"].to_pylist(), self.shingle_words)
            signatures = shingles.signatures(self.bands * self.band_slots)
            buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(block))
            for slot in signatures.reshape(-1, self.band_slots).T:
                buckets = mix64(buckets * GOLDEN_RATIO_64 + slot)
            contents = [
                b"".join(part.tobytes() for part in shingles[i])
                for i in range(len(block))
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "content": [
                        hashlib.sha256(content).digest()[:16] for content in contents
                    ],
                    "buckets": list(buckets.view(np.int64).reshape(-1, self.bands)),
                }
            )

    def _list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.blocks(batches):
            shingles = Shingles.of(block["text"].to_pylist(), self.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(arrays.owners(shingles.offsets)),
                    "shingle": shingles.hashes.view(np.int64),
                    "weight": shingles.weights,
                }
            )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the `(doc_id, pivot)` pairs whose exact similarity meets the threshold."""
        for block in arrays.blocks(batches):
            pair_texts, n = block["text"].to_pylist() + block[
                "pivot_text"
            ].to_pylist(), len(block)
            shingles = Shingles.of(pair_texts, self.shingle_words)
            similarities = np.array([shingles.similarity(i, n + i) for i in range(n)])
            yield block.select(["doc_id", "pivot"]).filter(
                similarities >= self.threshold - TOLERANCE
            )

    def _connect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges that connect clusters within each tile."""
        for batch in batches:
            edges = set()
            for cluster_ids, tile_texts in (
                tile.values.flatten() for tile in batch["members"]
            ):
                shingles = Shingles.of(tile_texts.to_pylist(), self.shingle_words)
                edges.update(
                    shingles.joining_links(cluster_ids.to_numpy(), self.threshold)
                )
            endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _find_candidates(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return colliding documents with their shared `buckets`, collisions (`meetings`) and text."""
    bands = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        bands.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    collisions = salted_lookup(bands, shared_buckets, "bucket").filter(
        col("count").isNotNull()
    )
    candidates = collisions.groupBy("doc_id").agg(
        collect_list("bucket").alias("buckets"),
        F.sum(col("count") - 1).alias("meetings"),
    )
    return materialize(candidates.join(corpus, "doc_id"), "candidates")


def _with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return lookup(df, clusters, "doc_id").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the load of the bucket and its largest cluster.

    Buckets with identical members are deduplicated, since a small group collides in many bands.
    """
    members = members.select("bucket", "doc_id", "class_id", "load")
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("doc_id")).alias("roster")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("load").alias("bucket_load"),
        F.max("load").alias("main_load"),
        max_by("class_id", struct("load", "class_id")).alias("main_class"),
        bit_xor("roster").alias("roster"),
    )
    unresolved_buckets = (
        bucket_stats.filter("main_load < bucket_load")
        .groupBy("roster", "bucket_load", "main_load", "main_class")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    with_bucket_stats = salted_lookup(
        members, materialize(unresolved_buckets, "undecided-buckets"), "bucket"
    )
    return materialize(
        with_bucket_stats.filter(col("main_class").isNotNull()), "undecided-members"
    )
