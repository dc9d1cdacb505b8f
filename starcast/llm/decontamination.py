"""Detect exact and edited benchmark items in training data using n-gram seeds and local alignment.

1. Use every word n-gram of an item as a seed. Common n-grams are included because they may be the
   only ones left in an edited copy.
2. Extract the passages around seed hits in a single scan, then join them to items on the seed.
   Frequent seeds are salted to mitigate skew.
3. Score each item against the words around its seed hits with Smith-Waterman alignment, skipping
   candidates ruled out by an upper bound on the score.

Only words near seed hits are shuffled. The scan accesses the benchmark through a Bloom filter, so
the benchmark can be of any size. Passage length and candidate items per row are both bounded, so
alignment is spread across many tasks even if one document contains an entire benchmark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from starcast.llm import arrays
from starcast.llm.alignment import (
    GAP,
    MATCH,
    find_best_local_alignment,
    may_reach_score,
)
from starcast.llm.bloom import broadcast_bloom_filter
from starcast.llm.corpus import (
    prepare_for_python_udf,
    deduplicate_by_id,
    text_or_empty,
    texts,
    without,
)
from starcast.llm.hashing import gram_hashes, word_hashes
from starcast.operators.keyed import lookup
from starcast.operators.salting import explode_salts, hash_salt, salted_lookup
from starcast.storage.scratch import materialize

# Columns that identify a passage, and the maximum span of its seed hits as a multiple of `reach`.
_PASSAGE_KEY = ["doc_id", "first_word"]
_REACHES_PER_PASSAGE = 16

_ITEM_SCHEMA = "item bigint, item_id bigint, words array<bigint>, grams array<bigint>"
_PASSAGE_SCHEMA = (
    "doc_id bigint, first_word bigint, words array<bigint>, places array<bigint>,"
    " grams array<bigint>"
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class Decontaminator:
    """Match documents against benchmark items by word, ignoring case and punctuation.

    Alignment scores are normalized by the score of an exact copy. The default `min_score` is met
    by half an item, or by a full item with a third of its words replaced. The raw score must also
    be equivalent to at least `min_words` matching words, so shorter items require an exact match.
    A raw score equivalent to `enough_words` matches regardless of `min_score`, which catches
    excerpts of long items. Items longer than `section_words` are split into sections of that
    length with 50% overlap, and take the score of their best section.

    A copy is aligned if and only if it retains `seed_words` consecutive words of an item.
    `items_per_row` is the approximate maximum number of candidate items per passage row; it
    affects how work is distributed but not the results.
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    section_words: int = 256
    items_per_row: int = 256
    enough_words: int = 20

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each matching (`doc_id`, `item_id`) pair with the best `score` and its `end_word`.

        The benchmark must have an integer `item_id` and a `text` column. Items are deduplicated by
        text, keeping the smallest ID. Null texts are treated as empty, and texts shorter than a
        seed never match. Long texts are not truncated. Null and duplicate document IDs are handled
        as in `deduplicate_by_id`, and other columns are ignored. The result is empty if either
        input is empty.
        """
        corpus = prepare_for_python_udf(texts(deduplicate_by_id(docs)))
        items = self._items(benchmark)
        seeds = self._seeds(items)
        max_words = items.agg(F.max(size("words"))).first()[0] or 0
        passages = self._passages(
            corpus, seeds, reach=max_words + self._most_gaps(max_words)
        )

        hits = passages.select(*_PASSAGE_KEY, inline(arrays_zip("places", "grams")))
        hits = salted_lookup(
            hits.toDF(*_PASSAGE_KEY, "place", "gram"), seeds, "gram"
        ).dropna()
        item_starts = collect_set(col("place") - col("item_place")).alias("origins")
        pairs = materialize(
            hits.groupBy(*_PASSAGE_KEY, "item").agg(item_starts), "seeded-pairs"
        )
        aligned = self._with_suspects(passages, pairs, items).mapInArrow(
            self._align, "doc_id bigint, item_id bigint, score double, end_word bigint"
        )
        return aligned.groupBy("doc_id", "item_id").agg(
            F.max("score").alias("score"),
            min_by("end_word", struct(-col("score"), "end_word")).alias("end_word"),
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's `contaminated` flag, match count (`n_items`) and best match.

        `item_id` and `score` describe the best match, with ties broken by the smallest ID.
        Uncontaminated documents have a null `item_id` and a score of 0.
        """
        best_matches = (
            self.matches(docs, benchmark)
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_items"),
                min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
                F.max("score").alias("score"),
            )
        )
        doc_ids = texts(deduplicate_by_id(docs)).select("doc_id")
        joined = lookup(doc_ids, best_matches, "doc_id").fillna(0, ["n_items", "score"])
        contaminated = (col("n_items") > 0).alias("contaminated")
        return joined.select("doc_id", contaminated, "n_items", "item_id", "score")

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving all columns."""
        return without(docs, lambda: self.matches(docs, benchmark))

    def _needed(self, n_words: int) -> float:
        """Return the minimum raw alignment score for an item of `n_words` words to match."""
        required_words = min(self.min_score * n_words, self.enough_words)
        return MATCH * min(n_words, max(self.min_words, required_words))

    def _most_gaps(self, n_words: int) -> int:
        """Return the maximum number of inserted words that still allows a match."""
        return int((self._needed(n_words) - MATCH * n_words) / GAP)

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return hashed `words` and `grams` for each distinct item or section, keyed by `item`."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in arrays.blocks(batches):
                offsets, words, positions, ngrams = self._scan(
                    block, lambda g: np.arange(len(g))
                )
                ngram_lists = arrays.to_list_array(
                    np.searchsorted(positions, offsets), ngrams
                )
                block = block.append_column(
                    "words", arrays.to_list_array(offsets, words)
                )
                yield block.append_column("grams", ngram_lists).drop_columns("text")

        item_id = F.min("item_id").cast("bigint").alias("item_id")
        distinct_items = benchmark.groupBy(text_or_empty().alias("text")).agg(item_id)
        keyed_items = distinct_items.select(
            xxhash64("text").alias("item"), "item_id", "text"
        )
        section_size = self.section_words
        stride = self.section_words // 2
        last_start = greatest(size("words") - section_size, lit(0))
        starts = sequence(lit(0), last_start + stride - 1, lit(stride))
        start = least("start", last_start) + 1
        sections = (
            keyed_items.mapInArrow(tokenize, _ITEM_SCHEMA)
            .withColumn("start", explode(starts))
            .select(
                xxhash64("item", "start").alias("item"),
                "item_id",
                F.slice("words", start, section_size).alias("words"),
                F.slice("grams", start, section_size - self.seed_words + 1).alias(
                    "grams"
                ),
            )
        )
        return materialize(sections, "items")

    def _scan(
        self,
        block: pa.RecordBatch,
        select_positions: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return text offsets, word hashes, and the positions and hashes of selected n-grams."""
        offsets, words = word_hashes(block["text"].to_pylist())
        ngrams = gram_hashes(words, self.seed_words).view(np.int64)
        positions = select_positions(ngrams)
        text_ends = offsets[np.searchsorted(offsets, positions, "right")]
        positions = positions[positions + self.seed_words <= text_ends]
        return offsets, words.view(np.int64), positions, ngrams[positions]

    def _seeds(self, items: DataFrame) -> DataFrame:
        """Return one row per seed occurrence: its `gram`, `item` and position (`item_place`)."""
        ngrams = items.select("item", posexplode("grams").alias("item_place", "gram"))
        return materialize(ngrams, "seeds")

    def _passages(self, corpus: DataFrame, seeds: DataFrame, reach: int) -> DataFrame:
        """Extract the passages within `reach` words of a seed hit, along with the hit positions."""
        seed_filter = broadcast_bloom_filter(seeds, "gram")

        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in arrays.blocks(batches):
                offsets, words, positions, ngrams = self._scan(block, seed_filter)
                rows = np.searchsorted(offsets, positions, "right") - 1
                bins = positions - (positions - offsets[rows]) % (
                    _REACHES_PER_PASSAGE * reach + 1
                )
                is_first_hit = (np.diff(bins, prepend=-1) > 0) | (
                    np.diff(positions, prepend=0) > 2 * reach
                )
                hit_offsets = np.append(np.flatnonzero(is_first_hit), len(positions))
                rows = rows[is_first_hit]
                starts = np.maximum(positions[is_first_hit] - reach, offsets[rows])
                lengths = (
                    np.minimum(
                        positions[hit_offsets[1:] - 1] + reach + 1, offsets[rows + 1]
                    )
                    - starts
                )
                passage_words = words[arrays.ranges(starts, lengths)]
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(rows),
                        "first_word": starts - offsets[rows],
                        "words": arrays.to_list_array(
                            arrays.lengths_to_offsets(lengths), passage_words
                        ),
                        "places": arrays.to_list_array(
                            hit_offsets, positions - starts[arrays.owners(hit_offsets)]
                        ),
                        "grams": arrays.to_list_array(hit_offsets, ngrams),
                    }
                )

        return materialize(
            corpus.mapInArrow(extract_passages, _PASSAGE_SCHEMA), "passages"
        )

    def _with_suspects(
        self, passages: DataFrame, pairs: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Join passages to their candidate items, salting skewed passages across multiple rows."""
        skewed = (
            pairs.groupBy(*_PASSAGE_KEY)
            .count()
            .filter(col("count") > self.items_per_row)
        )
        skewed = materialize(skewed, "crowded-passages")

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_counts = salted_lookup(df, skewed, *_PASSAGE_KEY).fillna(1, "count")
            return with_counts.select(*df.columns, salt.alias("salt"))

        salted_pairs = add_salt(pairs, hash_salt(["item"], "count", self.items_per_row))
        salted_pairs = salted_lookup(
            salted_pairs, items.drop("grams"), "item", sample_from=pairs
        )
        replicated = add_salt(
            passages.drop("places", "grams"), explode_salts("count", self.items_per_row)
        )
        candidates = collect_list(struct("item_id", "words", "origins")).alias(
            "suspects"
        )
        return (
            salted_pairs.groupBy(*_PASSAGE_KEY, "salt")
            .agg(candidates)
            .join(replicated, [*_PASSAGE_KEY, "salt"])
        )

    def _align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align each passage with its candidate items and yield batches of matches."""
        for batch in batches:
            offsets, words = arrays.from_list_array(batch["words"])
            matches = []
            for row, passage in enumerate(np.split(words, offsets[1:-1])):
                doc_id = batch["doc_id"][row].as_py()
                first_word = batch["first_word"][row].as_py()
                for candidate in batch["suspects"][row].values:
                    item, item_starts = (
                        candidate[c].values.to_numpy() for c in ("words", "origins")
                    )
                    for score, end in self._alignments(
                        item, passage, np.sort(item_starts)
                    ):
                        match = (
                            doc_id,
                            candidate["item_id"].as_py(),
                            score,
                            first_word + end,
                        )
                        matches.append(dict(zip(_MATCH_SCHEMA.names, match)))
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    def _alignments(
        self, item: np.ndarray, passage: np.ndarray, item_starts: np.ndarray
    ) -> Iterator[tuple[float, int]]:
        """Yield the score and end position of each match near the starts implied by seed hits."""
        threshold = self._needed(len(item))
        max_gaps = self._most_gaps(len(item))
        windows = arrays.merge_spans(
            (item_starts - max_gaps).clip(min=0), item_starts + len(item) + max_gaps
        )
        for start, end in zip(*windows):
            if may_reach_score(item, passage[start:end], threshold):
                score, match_end = find_best_local_alignment(item, passage[start:end])
                if score >= threshold:
                    yield score / (MATCH * len(item)), int(start) + match_end
