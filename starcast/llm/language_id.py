"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.errors import BadInputError
from starcast.llm import arrays
from starcast.llm.corpus import prepare_for_python_udf, texts
from starcast.llm.hashing import classify_code_points, to_code_points

UNDETERMINED = "und"

# The 32-bit multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
_CHUNK_SIZE = 1 << 16


def _extract_letters(block: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return text offsets and letter code points, with a single space around each word."""
    offsets, code_points = to_code_points(block)
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    return (
        arrays.lengths_to_offsets(lengths),
        np.where(is_letter, code_points, _SPACE)[keep_mask],
    )


@dataclass(frozen=True)
class NaiveBayesLanguageClassifier:
    """Estimator that hashes n-grams of 1 to `max_gram` characters into `2 ** hash_bits` buckets.

    Text is lowercased and only letters are used. `max_languages` limits the size of the matrix
    that is collected and broadcast (64 MB by default); exceeding that many labels raises an error.
    """

    max_gram: int = 4
    hash_bits: int = 16
    smoothing: float = 0.1
    max_languages: int = 256

    def sparse_counts(
        self, offsets: np.ndarray, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse matrices that sum to the per-text n-gram counts of a block.

        Each matrix is a tuple of row indices, row offsets and one bucket index per n-gram. N-grams
        that cross a text boundary are assigned to an extra sentinel bucket at the end.
        """
        padded = np.append(code_points, np.full(self.max_gram, _SPACE))
        for start in range(0, len(code_points), _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, len(code_points))
            rows = np.arange(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            )
            row_offsets = offsets[rows[0] : rows[-1] + 2].clip(start, end) - start
            hashes = np.zeros(end - start, np.uint32)
            for char_offset in range(self.max_gram):
                hashes ^= hashes >> 15
                hashes += padded[start + char_offset : end + char_offset]
                hashes *= _HASH_MULTIPLIER
                buckets = (hashes >> (32 - self.hash_bits)).astype(np.intp)
                invalid_starts = (
                    offsets[rows + 1, None] - np.arange(1, char_offset + 1)
                ).ravel()
                invalid_starts = invalid_starts[
                    (start <= invalid_starts) & (invalid_starts < end)
                ]
                buckets[invalid_starts - start] = 1 << self.hash_bits
                yield rows, row_offsets, buckets

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Fit a model on the full `text` of every row with a non-null `lang`.

        Counts are pre-aggregated per partition, so shuffle size does not depend on row count or
        language skew. Duplicate rows are counted each time they occur.
        """
        labelled = texts(docs, "lang").filter(col("lang").isNotNull())
        doc_counts = dict(labelled.groupBy("lang").count().take(self.max_languages + 1))
        if len(doc_counts) > self.max_languages:
            raise BadInputError(
                f"there are more than {self.max_languages} language labels"
            )
        languages = sorted(doc_counts)
        n_buckets = (1 << self.hash_bits) + 1
        language_offsets = {
            language: i * n_buckets for i, language in enumerate(languages)
        }

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(languages) * n_buckets, np.int64)
            for block in arrays.blocks(batches):
                base_indices = np.array(
                    [
                        language_offsets[language]
                        for language in block["lang"].to_pylist()
                    ]
                )
                letters = _extract_letters(block["text"].to_pylist())
                for rows, row_offsets, buckets in self.sparse_counts(*letters):
                    np.add.at(
                        totals,
                        np.repeat(base_indices[rows], np.diff(row_offsets)) + buckets,
                        1,
                    )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_indices, "n": totals[nonzero_indices]}
            )

        partial_counts = prepare_for_python_udf(labelled.drop("doc_id")).mapInArrow(
            count_ngrams, "cell bigint, n bigint"
        )
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(languages), n_buckets))
        counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
        counts[:, -1] = 0
        smoothed = counts + self.smoothing
        # Mask buckets unseen in training: they carry no signal and would favour the rarest language.
        log_likelihoods = np.log(
            smoothed / smoothed.sum(1, keepdims=True)
        ) * counts.any(0)
        log_priors = np.log(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        )
        return LanguageModel(
            self, languages, log_priors, log_likelihoods.astype(np.float32)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model holding each language's log prior and per-bucket log-likelihoods."""

    settings: NaiveBayesLanguageClassifier
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, most likely language (`lang_pred`) and posterior (`score`).

        Predictions use only the text, without truncation. Ties are broken by label sort order. The
        result is `und` with a score of 0 if the text is null or has no letters, or if the model
        was fitted without labels. Rows are scored independently, so null and duplicate IDs are
        preserved. Other columns are ignored. Empty input produces an empty result.
        """
        if not self.languages:
            default_cols = lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
            return texts(docs).select("doc_id", *default_cols)
        settings = self.settings
        log_priors = self.log_priors
        labels = pa.array([*self.languages, UNDETERMINED])
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self.log_likelihoods
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in arrays.blocks(batches):
                offsets, code_points = _extract_letters(block["text"].to_pylist())
                scores = np.repeat(log_priors[:, None], len(block), axis=1)
                for rows, row_offsets, buckets in settings.sparse_counts(
                    offsets, code_points
                ):
                    for lang_scores, weights in zip(scores, broadcast_weights.value):
                        terms = weights.take(buckets)
                        lang_scores[rows] += np.add.reduceat(
                            terms, row_offsets[:-1], dtype=float
                        )
                posterior = 1 / np.exp(scores - scores.max(0)).sum(0)
                has_letter = np.diff(offsets) > 1
                predictions = labels.take(
                    np.where(has_letter, scores.argmax(0), len(scores))
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "lang_pred": predictions,
                        "score": posterior * has_letter,
                    }
                )

        schema = "doc_id bigint, lang_pred string, score double"
        return prepare_for_python_udf(texts(docs)).mapInArrow(predict_batches, schema)
