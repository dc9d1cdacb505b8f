"""Toxicity classification with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression over marker words, a few style features, and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so each model
weights its predecessors according to their performance on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from starcast.llm import arrays
from starcast.llm.corpus import (
    bounded_sample,
    prepare_for_python_udf,
    deduplicate_by_id,
    text_or_empty,
    texts,
)
from starcast.llm.hashing import word_hashes
from starcast.llm.logistic import Features, LogisticModel, fit_logistic
from starcast.operators.frames import union_all
from starcast.storage.scratch import materialize, short_lived_scratch

REJECTION_THRESHOLD = 0.5
N_STYLE_FEATURES = 4

# Stem by prefix: the inflected forms of a word are too rare to learn individually.
STEM_LENGTH = 5

# A marker must be at least MIN_LIFT times as frequent in its category as outside it, and its
# log-likelihood ratio must be significant at p < 0.001.
MIN_LIFT = 2
MIN_LIKELIHOOD_RATIO = 10.83


def _extract_text_features(
    block: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct words and stems, plus style features.

    The style features are length, lexical diversity, and the ratios of ASCII capitals and symbols.
    """
    offsets, words = word_hashes(block)
    terms = np.column_stack([words, word_hashes(block, stem=STEM_LENGTH)[1]]).view(
        np.int64
    )
    sorted_terms = [
        np.sort(doc_terms, axis=None) for doc_terms in np.split(terms, offsets[1:-1])
    ]
    distinct = [
        doc_terms[arrays.run_offsets(doc_terms)[:-1]] for doc_terms in sorted_terms
    ]
    n_words = np.diff(offsets)
    n_distinct = np.array([len(doc_terms) for doc_terms in distinct])

    counts = np.array(
        [np.bincount(np.frombuffer(t.encode(), "u1"), minlength=256) for t in block]
    )
    symbols = [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()]
    n_bytes = np.maximum(counts.sum(1), 1)
    style = [
        np.log1p(n_words) / 5 - 1,
        n_distinct / np.maximum(n_words, 1) - 1,
        np.sqrt(counts[:, ord("A") : ord("Z") + 1].sum(1) / n_bytes),
        np.sqrt(counts[:, symbols].sum(1) / n_bytes),
    ]
    return (
        arrays.lengths_to_offsets(n_distinct),
        np.concatenate(distinct),
        np.column_stack(style),
    )


def _find_markers(
    offsets: np.ndarray, words: np.ndarray, markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and marker index of each word found in the sorted `markers`."""
    # Prefilter on the low hash bits to skip the binary search for nearly all words.
    prefilter = np.zeros(1 << 18, bool)
    prefilter[markers & (len(prefilter) - 1)] = True
    candidates = np.flatnonzero(prefilter[words & (len(prefilter) - 1)])
    indices = np.searchsorted(markers, words[candidates]).clip(max=len(markers) - 1)
    is_match = markers[indices] == words[candidates]
    return (
        np.searchsorted(offsets, candidates[is_match], "right") - 1,
        indices[is_match],
    )


@dataclass(frozen=True)
class ChainModel:
    """A fitted classifier chain: sorted marker hashes and one model per category, in order."""

    markers: np.ndarray
    links: dict[str, LogisticModel]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. `text` must not be null."""

        def predict(block: list[str]) -> np.ndarray:
            offsets, words, style = _extract_text_features(block)
            features = Features(style, *_find_markers(offsets, words, self.markers))
            for model in self.links.values():
                features = features.with_dense(model.predict(features))
            return features.dense[:, N_STYLE_FEATURES:]

        @arrow_udf(", ".join(f"`{category}` double" for category in self.links))
        def predict_udf(column: pa.Array) -> pa.Array:
            blocks = arrays.blocks([pa.record_batch({"text": column})])
            probs = np.concatenate(
                [predict(block["text"].to_pylist()) for block in blocks]
            )
            return pa.StructArray.from_arrays(list(probs.T), list(self.links))

        return predict_udf(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and per-category `probability` struct, without a shuffle.

        Null text is treated as empty and scored like any text without markers. Texts are never
        truncated. Rows are scored independently, so null and duplicate ids are preserved. Other
        columns are ignored, and empty input produces empty output.
        """
        probability = self.probabilities(col("text")).alias("probability")
        return prepare_for_python_udf(texts(docs)).select("doc_id", probability)

    def drop_rejected(
        self, docs: DataFrame, category: str, threshold: float = REJECTION_THRESHOLD
    ) -> DataFrame:
        """Keep rows whose probability for `category` is below `threshold`, with all columns."""
        return prepare_for_python_udf(docs).filter(
            self.probabilities(text_or_empty())[category] < threshold
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Estimator for a classifier chain.

    Trains on at most `max_examples` labelled documents, sampled by a hash of their id. Their
    labels are broadcast, and up to `markers_per_category` marker words per category are collected
    to the driver. The least significant markers get the full L2 `penalty`, which decreases as a
    marker's log-likelihood ratio increases.
    """

    max_examples: int = 50_000
    markers_per_category: int = 2048
    folds: int = 4
    penalty: float = 2.0

    def fit(
        self, docs: DataFrame, labels: DataFrame, categories: Sequence[str]
    ) -> ChainModel:
        """Fit one model per category, in order, on the 0/1 column of that name in `labels`.

        A null label excludes the document from that category only. Duplicate labels resolve to
        their maximum, and labels without a matching document are ignored. A category with no
        labelled documents gets a probability near 0 for every text.
        """

        def encode_markers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, indices = _find_markers(
                    *arrays.from_list_array(batch["words"]), markers
                )
                lists = arrays.to_list_array(
                    np.searchsorted(rows, np.arange(len(batch) + 1)), indices
                )
                yield batch.set_column(
                    batch.schema.names.index("words"), "words", lists
                )

        with short_lived_scratch(docs.sparkSession):
            examples = materialize(self._examples(docs, labels, categories), "examples")
            markers, llr_scores = self._choose_markers(examples, len(categories))
            sample = (
                examples.mapInArrow(encode_markers, examples.schema)
                .toArrow()
                .sort_by("doc_id")
            )
        (_, flat_labels), (_, style), (offsets, indices) = (
            arrays.from_list_array(sample[c].combine_chunks())
            for c in ("labels", "style", "words")
        )
        features = Features(
            style.reshape(-1, N_STYLE_FEATURES), arrays.owners(offsets), indices
        )
        folds, models = sample["fold"].to_numpy(), {}
        for i, category in enumerate(categories):
            category_labels = flat_labels[i :: len(categories)]
            penalties = self.penalty * (MIN_LIKELIHOOD_RATIO / llr_scores[i]) ** 2
            models[category] = fit_logistic(features, category_labels, penalties)
            if len(models) < len(categories):
                oof_probs = self._out_of_fold(
                    features, category_labels, folds, penalties
                )
                features = features.with_dense(oof_probs)
        return ChainModel(markers, models)

    def _out_of_fold(
        self,
        features: Features,
        labels: np.ndarray,
        folds: np.ndarray,
        penalties: np.ndarray,
    ) -> np.ndarray:
        """Predict each example's probability with a model fitted on the other folds."""
        oof_probs = np.zeros(len(labels))
        for fold in range(self.folds):
            train_labels = np.where(folds == fold, np.nan, labels)
            model = fit_logistic(features, train_labels, penalties)
            oof_probs[folds == fold] = model.predict(features)[folds == fold]
        return oof_probs

    def _examples(
        self, docs: DataFrame, labels: DataFrame, categories: Sequence[str]
    ) -> DataFrame:
        """Sample documents and return their `labels` (NaN if null), `words`, `style` and `fold`."""
        label_aggs = [
            F.max((col(name).cast("double") > 0).cast("double")) for name in categories
        ]
        label_array = array(*(coalesce(label, lit(np.nan)) for label in label_aggs))
        matched_labels = (
            labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
            .agg(label_array.alias("labels"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample = bounded_sample(matched_labels, self.max_examples, "doc_id")

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in arrays.blocks(batches):
                offsets, words, style = _extract_text_features(
                    block["text"].to_pylist()
                )
                with_words = block.append_column(
                    "words", arrays.to_list_array(offsets, words)
                )
                yield with_words.append_column(
                    "style", pa.array(list(style))
                ).drop_columns("text")

        # Assign duplicate texts to the same fold to prevent leakage between folds.
        fold = pmod(xxhash64("text"), lit(self.folds)).alias("fold")
        labelled = prepare_for_python_udf(texts(deduplicate_by_id(docs))).join(
            broadcast(sample), "doc_id"
        )
        return labelled.select("doc_id", "labels", fold, "text").mapInArrow(
            featurize,
            "doc_id bigint, labels array<double>, fold bigint, words array<bigint>,"
            " style array<double>",
        )

    def _choose_markers(
        self, examples: DataFrame, n_categories: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top markers' sorted hashes and a row of log-likelihood ratios per category."""
        label_counts = [
            count_if(col("labels")[category] == label)
            for category in range(n_categories)
            for label in (1, 0)
        ]
        totals = examples.agg(*label_counts).first()
        candidates = []
        for category in range(n_categories):
            pos_count, neg_count = label_counts[2 * category : 2 * category + 2]
            pos_total, neg_total = (
                max(n, 1) for n in totals[2 * category : 2 * category + 2]
            )
            pooled_rate = (pos_count + neg_count) / (pos_total + neg_total)
            llr = 2 * sum(
                when(
                    observed > 0, observed * log(observed / (pooled_rate * n))
                ).otherwise(0)
                for observed, n in ((pos_count, pos_total), (neg_count, neg_total))
            )
            has_min_lift = pos_count / pos_total >= MIN_LIFT * neg_count / neg_total
            score = when(has_min_lift, llr).alias("evidence")
            candidates.append(struct(lit(category).alias("category"), score))
        scored = (
            examples.select("labels", explode("words").alias("word"))
            .groupBy("word")
            .agg(array(*candidates).alias("candidates"))
            .select("word", inline("candidates"))
            .filter(col("evidence") >= MIN_LIKELIHOOD_RATIO)
        )
        scored, order = materialize(scored, "markers"), [desc("evidence"), "word"]
        top_markers = union_all(
            scored.filter(col("category") == i)
            .orderBy(order)
            .limit(self.markers_per_category)
            for i in range(n_categories)
        )
        words, categories, ratios = (
            column.to_numpy() for column in top_markers.toArrow().columns
        )
        markers, indices = np.unique(words, return_inverse=True)
        llr_scores = np.full((n_categories, len(markers)), MIN_LIKELIHOOD_RATIO)
        llr_scores[categories, indices] = ratios
        return markers, llr_scores
