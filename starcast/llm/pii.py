"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify them.

All corpus processing runs in Spark SQL, including tree inference. Only training, on a bounded
sample of annotated candidates, uses NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    decode,
    desc,
    encode,
    exists,
    exp,
    format_string,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from starcast.errors import BadInputError
from starcast.llm.boosting import (
    TreeEnsemble,
    fit_calibration,
    fit_boosted_trees,
    threshold_for_precision,
)
from starcast.llm.corpus import bounded_sample, deduplicate_by_id, texts
from starcast.llm.expressions import let, or_empty
from starcast.llm.logistic import sigmoid
from starcast.llm.pii_candidates import CANDIDATE_GENERATORS, find_candidate_spans
from starcast.operators.frames import with_columns_once
from starcast.operators.keyed import lookup
from starcast.storage.scratch import short_lived_scratch

_PRECEDING_ROWS = Window.unboundedPreceding, -1


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble with its calibration (slope, intercept) and per-kind probability thresholds."""

    forest: TreeEnsemble
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find_spans(self, docs: DataFrame) -> DataFrame:
        """Return the spans to redact: `doc_id`, `kind`, `start`, `end`, `certain`, `probability`.

        Offsets are in code points, and `end` is exclusive. Spans identified by format alone
        (`certain`) are always kept. Others must meet their kind's threshold and not be contained in
        a selected span. Ties between identical spans go to the higher probability, then to the kind
        that sorts first.

        Null and empty texts have no spans, and long texts are not truncated. Null and duplicate ids
        are handled as in `deduplicate_by_id`, other columns are ignored, and empty input yields
        empty output.
        """
        slope, intercept = self.calibration
        log_odds = slope * self.forest.margin(col("features")) + intercept
        candidates = find_candidate_spans(texts(deduplicate_by_id(docs)))
        scored = with_columns_once(candidates, probability=1 / (1 + exp(-log_odds)))
        thresholds = create_map(*map(lit, chain.from_iterable(self.thresholds.items())))
        span_window = Window.partitionBy("doc_id").orderBy(
            "start", desc("end"), desc("certain"), desc("probability"), "kind"
        )
        max_prev_end = coalesce(
            F.max("end").over(span_window.rowsBetween(*_PRECEDING_ROWS)), lit(0)
        )
        return (
            scored.filter(
                col("certain") | (col("probability") >= thresholds[col("kind")])
            )
            .withColumn("reached", max_prev_end)
            .filter(col("certain") | (col("end") > col("reached")))
            .drop("features", "reached")
        )


@dataclass(frozen=True)
class PiiDetectorTrainer:
    """Trains a `PiiDetector` on annotated documents.

    At most `max_candidates` annotated candidates are sampled by hash and collected. Candidates from
    a quarter of the documents are held out for calibration. Each kind's threshold is the lowest
    value, no less than `min_probability`, at which its held-out spans reach `precision`.
    """

    max_candidates: int = 50_000
    n_trees: int = 60
    depth: int = 4
    step: float = 0.3
    precision: float = 0.95
    min_probability: float = 0.3

    def fit(self, annotated: DataFrame) -> PiiDetector:
        """Train on `doc_id`, `text` and `spans`, a list of ground-truth `kind`, `start` and `end`.

        A candidate is positive if it matches an annotation, where `phone` also matches
        `loose_phone` and so on. Candidates strictly contained in an annotated span are excluded,
        and a null list is treated as empty. Raises `BadInputError` if the training or held-out
        split has no candidates.
        """
        annotated = texts(
            deduplicate_by_id(annotated), or_empty("spans").alias("spans")
        )

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == col("start")) & (span["end"] == col("end"))
            return same_offsets & col("kind").endswith(span["kind"])

        def strictly_contains_candidate(span: Column) -> Column:
            left_gap = col("start") - span["start"]
            right_gap = span["end"] - col("end")
            return (left_gap >= 0) & (right_gap >= 0) & (left_gap + right_gap > 0)

        candidates = find_candidate_spans(annotated).join(
            annotated.select("doc_id", "spans"), "doc_id"
        )
        labeled = candidates.filter(~exists("spans", strictly_contains_candidate))
        labeled = labeled.withColumn(
            "answer", exists("spans", matches_candidate).cast("int")
        ).drop("spans")
        is_held_out = pmod(xxhash64("doc_id"), lit(4)) == 0
        with short_lived_scratch(annotated.sparkSession):
            sample_df = bounded_sample(
                labeled, self.max_candidates, "doc_id", "kind", "start"
            )
            sample_rows = sample_df.select(
                "kind", "features", "answer", is_held_out
            ).collect()
        if len({held_out for *_, held_out in sample_rows}) < 2:
            raise BadInputError("there are too few annotated candidates to learn from")
        kinds, features, labels, held_out = map(np.array, zip(*sample_rows))
        ensemble = fit_boosted_trees(
            features[~held_out], labels[~held_out], self.n_trees, self.depth, self.step
        )
        margins = ensemble.margins(features[held_out])
        slope, intercept = fit_calibration(margins, labels[held_out])
        probabilities, kinds = sigmoid(slope * margins + intercept), kinds[held_out]
        constraints = self.precision, self.min_probability
        thresholds = {
            k: threshold_for_precision(probabilities[kinds == k], *constraints)
            for k in CANDIDATE_GENERATORS
        }
        return PiiDetector(ensemble, (slope, intercept), thresholds)


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each `doc_id` and its `text`, with every span replaced by a tag such as `[EMAIL]`.

    Overlapping spans are removed entirely and produce one tag each. Null text becomes empty.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    max_prev_end = coalesce(
        F.max("end").over(span_window.rowsBetween(*_PRECEDING_ROWS)), lit(0)
    )
    spans_by_doc = (
        spans.withColumn("resume", max_prev_end)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "end", "kind", "resume"))).alias(
                "cuts"
            )
        )
    )

    def replace_spans(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                substring(utf32_text, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def render_segment(span: Column) -> Column:
            tag = format_string("[%s]", upper(span["kind"]))
            return concat(slice_text(span["resume"], span["start"]), tag)

        suffix = slice_text(array_max(col("cuts")["end"]), length("text"))
        return concat(array_join(transform("cuts", render_segment), ""), suffix)

    # UTF-32 uses four bytes per character, so slicing doesn't have to scan the preceding text.
    redacted = let(encode("text", "UTF-32"), replace_spans)
    text = when(size(or_empty("cuts")) > 0, redacted).otherwise(col("text"))
    return lookup(texts(deduplicate_by_id(docs)), spans_by_doc, "doc_id").select(
        "doc_id", text.alias("text")
    )
