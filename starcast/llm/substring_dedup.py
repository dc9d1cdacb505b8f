"""Exact substring deduplication: remove repeats of long byte strings using suffix arrays.

A *window* is a substring of `min_bytes` bytes, and its *anchor* (minimizer) is the minimum hash of
its q-grams. Identical windows have the same anchor, so the corpus can be partitioned by anchor and
a suffix array built independently for each partition. Consecutive windows usually share an anchor
and are shuffled together as one *piece* of text.

1. Shuffle the anchors without their text. Windows with a unique anchor need no sorting.
2. Shuffle and deduplicate the remaining pieces, keeping the earliest. Split the pieces of skewed
   anchors again with longer q-grams, up to the full window length.
3. Build a suffix array in each task and emit the first occurrence of each distinct window.
4. Remove all other occurrences from their documents.

Hashes are only used for partitioning. A collision affects performance, but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm import arrays
from starcast.llm.anchors import find_anchored_runs
from starcast.llm.corpus import prepare_for_python_udf, deduplicate_by_id, texts
from starcast.llm.suffix_array import first_occurrences
from starcast.operators.frames import union_all
from starcast.operators.salting import salted_lookup
from starcast.storage.scratch import (
    materialize,
    materialize_result,
    eager_shuffle_cleanup,
)

_PIECES = "anchor bigint, doc_id bigint, start int, end int, periodic boolean"
_SPANS = "doc_id bigint, start int, end int"
_RESULT = (
    "doc_id bigint, n_bytes bigint, starts array<int>, ends array<int>, kept binary"
)

# A contiguous document segment: (document id, start offset, bytes).
TextSegment = tuple[int, int, bytes]


def _find_uncovered_spans(
    row: dict[str, pa.Scalar], n_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window spans not covered by the disjoint spans in a row's `starts` and `ends`."""
    gap_starts = np.array([0])
    gap_ends = np.array([n_windows])
    if "starts" in row and row["starts"].is_valid:
        gap_starts = np.append(gap_starts, np.sort(row["ends"].values.to_numpy()))
        gap_ends = np.append(np.sort(row["starts"].values.to_numpy()), gap_ends)
    return gap_starts[gap_starts < gap_ends], gap_ends[gap_starts < gap_ends]


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*batch.columns))


def _zip_spans() -> Column:
    """Zip the `starts` and `ends` of disjoint spans into a sorted array of (`start`, `end`)."""
    return arrays_zip(
        sort_array("starts").alias("start"), sort_array("ends").alias("end")
    )


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect each document's disjoint spans into `starts` and `ends`, merging adjacent spans."""
    starts = collect_list("start")
    ends = collect_list("end")
    # Skip map-side aggregation, since a task rarely holds multiple spans of the same document.
    spans_by_doc = spans.repartition("doc_id").groupBy("doc_id")
    return spans_by_doc.agg(
        array_except(starts, ends).alias("starts"),
        array_except(ends, starts).alias("ends"),
    )


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every substring of `min_bytes` bytes that has an earlier occurrence in the corpus.

    Occurrences are ordered by document id, then by start offset. The other settings only affect
    performance: `anchor_bytes` is the initial q-gram length, and `block_bytes` is the target
    amount of text per suffix array.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    block_bytes: int = 1 << 17

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings; return `doc_id`, `n_bytes`, `removed` spans, `kept` bytes.

        Texts are processed as UTF-8 bytes, so a removal can split a multi-byte character. Spans
        are maximal, with an exclusive `end`. Matches are found in the original input and never
        cross document boundaries. Null text is treated as empty, texts shorter than `min_bytes`
        are unchanged, and long texts are processed in segments. Among identical texts, the one
        with the smallest id is kept. Null and duplicate ids are handled as in `deduplicate_by_id`,
        extra columns are ignored, and empty input produces empty output.
        """
        corpus = texts(deduplicate_by_id(docs)).select(
            "doc_id", lit(0).alias("start"), col("text").cast("binary").alias("data")
        )
        with eager_shuffle_cleanup(spark := docs.sparkSession):
            first_spans = materialize_result(
                spark, partial(self._firsts, corpus), "first-windows"
            )
        deduped = corpus.join(first_spans, "doc_id", "left").mapInArrow(
            self._cut_out_repeats, _RESULT
        )
        return deduped.select(
            "doc_id", "n_bytes", _zip_spans().alias("removed"), "kept"
        )

    @property
    def _first_gram(self) -> int:
        return min(self.anchor_bytes, self.min_bytes)

    def _firsts(self, corpus: DataFrame) -> DataFrame:
        """Return each document's spans of first-occurrence windows as `starts` and `ends`."""
        unique = materialize(
            _merge_spans_per_document(self._lone_pieces(corpus)), "unique-windows"
        )
        piece_sets = self._balanced_pieces(corpus.join(unique, "doc_id", "left"))
        first_spans = [
            self._first_windows(pieces, n_bytes) for pieces, n_bytes in piece_sets
        ]
        unique_spans = unique.select("doc_id", inline(_zip_spans()))
        return _merge_spans_per_document(union_all([unique_spans, *first_spans]))

    def _lone_pieces(self, corpus: DataFrame) -> DataFrame:
        """Return the window spans whose anchor occurs only once in the corpus."""
        split_pieces = partial(self._cut_pieces, gram=self._first_gram, with_data=False)
        is_unique = F.sum(1 + col("periodic").cast("int")) == 1
        return (
            prepare_for_python_udf(corpus)
            .mapInArrow(split_pieces, _PIECES)
            .groupBy("anchor")
            .agg(
                is_unique.alias("once"),
                *(F.min(c).alias(c) for c in ("doc_id", "start", "end")),
            )
            .filter("once")
            .select("doc_id", "start", "end")
        )

    def _balanced_pieces(self, rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Yield (distinct pieces, total bytes) pairs, splitting anchors that exceed a block.

        Skewed anchors come from frequent phrases that appear in many different contexts. Each
        iteration halves the gap between the q-gram and window lengths, so a few iterations are
        enough to separate all distinct windows.
        """
        gram = self._first_gram
        while True:
            split_pieces = partial(self._cut_pieces, gram=gram, with_data=True)
            pieces = (
                rows.mapInArrow(split_pieces, f"{_PIECES}, data binary")
                .groupBy("anchor", "data")
                .agg(F.min(struct("doc_id", "start")).alias("earliest"))
                .select("anchor", "earliest.*", "data", length("data").alias("size"))
            )
            pieces = materialize(pieces, "pieces")
            n_bytes = pieces.agg(F.sum("size")).first()[0] or 0
            sizes = pieces.groupBy("anchor").agg(F.sum("size").alias("load"))
            skewed = materialize(
                sizes.filter(col("load") > self.block_bytes), "crowded-anchors"
            )
            skewed_bytes = skewed.agg(F.sum("load")).first()[0]
            if not skewed_bytes or gram == self.min_bytes:
                yield pieces, n_bytes
                return
            flagged = salted_lookup(pieces, skewed, "anchor")
            yield flagged.filter(col("load").isNull()), n_bytes - skewed_bytes
            rows = flagged.filter(col("load").isNotNull()).select(
                "doc_id", "start", "data"
            )
            gram = (gram + self.min_bytes + 1) // 2

    def _first_windows(self, pieces: DataFrame, n_bytes: int) -> DataFrame:
        """Hash-partition pieces by anchor and return the spans of first-occurrence windows."""
        block_id = pmod(xxhash64("anchor"), lit(n_bytes // self.block_bytes + 1))
        blocks = pieces.select(
            block_id.alias("block"), "doc_id", "start", "data"
        ).groupBy("block")
        return blocks.applyInArrow(lambda rows: self._sort_block(rows), _SPANS)

    def _stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[TextSegment]]:
        """Yield size-bounded lists of segments, skipping the windows in each row's spans."""
        overlap = self.min_bytes - 1
        buffer = []
        buffer_bytes = 0
        for row in (row for batch in batches for row in _rows(batch)):
            doc_id, offset, data = (
                row[name].as_py() for name in ("doc_id", "start", "data")
            )
            for gap_start, gap_end in zip(
                *_find_uncovered_spans(row, len(data) - overlap)
            ):
                for start in range(gap_start, gap_end, self.block_bytes):
                    end = min(start + self.block_bytes, gap_end) + overlap
                    buffer.append((doc_id, offset + start, data[start:end]))
                    buffer_bytes += end - start
                    if buffer_bytes >= self.block_bytes:
                        yield buffer
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield buffer

    def _cut_pieces(
        self, batches: Iterator[pa.RecordBatch], gram: int, with_data: bool
    ) -> Iterator[pa.RecordBatch]:
        """Split rows into runs of windows sharing an anchor; `start` and `end` index windows."""
        for segments in self._stretches(batches):
            doc_ids, segment_starts, contents = zip(*segments)
            offsets, data = arrays.lengths_to_offsets(
                list(map(len, contents))
            ), b"".join(contents)
            runs = find_anchored_runs(
                offsets, np.frombuffer(data, np.uint8), self.min_bytes, gram
            )
            shift = (np.array(segment_starts) - offsets[:-1])[runs.owners]
            columns = {
                "anchor": runs.anchors,
                "doc_id": np.array(doc_ids, np.int64)[runs.owners],
                "start": (runs.starts + shift).astype(np.int32),
                "end": (runs.ends + shift).astype(np.int32),
                "periodic": runs.periodic,
            }
            if with_data:
                spans = zip(
                    runs.starts.tolist(), (runs.ends + self.min_bytes - 1).tolist()
                )
                columns["data"] = pa.array([data[start:end] for start, end in spans])
            yield pa.record_batch(columns)

    def _sort_block(self, pieces: pa.Table) -> pa.Table:
        """Concatenate pieces in corpus order and find first occurrences with one suffix array."""
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        # The separator byte prevents window spans from merging across pieces.
        contents = [content + b"\0" for content in pieces["data"].to_pylist()]
        offsets = arrays.lengths_to_offsets([len(content) for content in contents])
        window_starts = arrays.ranges(offsets[:-1], np.diff(offsets) - self.min_bytes)
        data = np.frombuffer(b"".join(contents), np.uint8)
        first_starts = first_occurrences(data, window_starts, self.min_bytes)
        starts, ends = arrays.merge_spans(first_starts, first_starts + 1)
        piece_indices = np.searchsorted(offsets, starts, side="right") - 1
        shift = (pieces["start"].to_numpy() - offsets[:-1])[piece_indices]
        return pa.table(
            {
                "doc_id": pieces["doc_id"].to_numpy()[piece_indices],
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
        )

    def _cut_out_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Remove the bytes of every window outside a document's first-occurrence spans."""
        overlap = self.min_bytes - 1
        for block in arrays.blocks(batches, column="data"):
            sizes = []
            removed_starts = []
            removed_ends = []
            deduped = []
            for row in _rows(block):
                data = row["data"].as_py()
                starts, ends = _find_uncovered_spans(row, len(data) - overlap)
                starts, ends = (
                    arr.tolist() for arr in arrays.merge_spans(starts, ends + overlap)
                )
                sizes.append(len(data))
                removed_starts.append(starts)
                removed_ends.append(ends)
                deduped.append(
                    b"".join(
                        data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "starts": pa.array(removed_starts, pa.list_(pa.int32())),
                    "ends": pa.array(removed_ends, pa.list_(pa.int32())),
                    "kept": pa.array(deduped, pa.binary()),
                }
            )
