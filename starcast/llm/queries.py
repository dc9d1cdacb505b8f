"""Predefined queries over a corpus directory. Each applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from starcast.llm.bpe import BytePairCodec
from starcast.llm.corpus import deduplicate_by_id, read_corpus, texts
from starcast.llm.decontamination import Decontaminator
from starcast.llm.exact_dedup import exact_duplicates
from starcast.llm.expressions import or_empty
from starcast.llm.language_id import NaiveBayesLanguageClassifier
from starcast.llm.near_dedup import NearDedup
from starcast.llm.pii import PiiDetectorTrainer
from starcast.llm.pii_candidates import CANDIDATE_GENERATORS
from starcast.llm.pii_examples import generate_synthetic_examples
from starcast.llm.sharding import assign_shards
from starcast.llm.substring_dedup import SubstringDedup
from starcast.llm.toxicity import REJECTION_THRESHOLD, ChainModel, ClassifierChain
from starcast.operators.keyed import lookup

N_SHARDS = 24
VOCABULARY_FILE = "word_bpe_49k.json"


def summarise_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `certain` span counts by kind, their digest, and all spans to redact.

    Spans are formatted as `kind:start:end` and ordered by kind, then start. `n_added` counts the
    spans detected only by the model.
    """
    docs = read_corpus(spark, data_dir)
    spans = (
        PiiDetectorTrainer().fit(generate_synthetic_examples(spark)).find_spans(docs)
    )
    kind_order = array_position(lit(list(CANDIDATE_GENERATORS)), col("kind"))
    entry = concat_ws(":", "kind", "start", "end").alias("entry")
    sorted_spans = sort_array(
        collect_list(struct(kind_order, "start", "kind", "certain", entry))
    )
    spans_by_doc = spans.groupBy("doc_id").agg(sorted_spans.alias("found"))
    all_spans = or_empty("found")
    certain_spans = F.filter(all_spans, lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return lookup(
        texts(deduplicate_by_id(docs)).select("doc_id"), spans_by_doc, "doc_id"
    ).select(
        "doc_id",
        *(
            count_spans(kind)
            for kind, generator in CANDIDATE_GENERATORS.items()
            if generator.certain
        ),
        sha2(array_join(certain_spans["entry"], ","), 256).alias("base_sha256"),
        array_join(all_spans["entry"], ",").alias("spans"),
        (size(all_spans) - size(certain_spans)).cast("bigint").alias("n_added"),
    )


def load_word_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE codec with end-of-word markers from `tokenizer_dir`, or `$TOKENIZER_DIR`."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(os.path.join(vocab_dir, VOCABULARY_FILE))


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = load_word_codec().encode(
        read_corpus(spark, data_dir), ["packed", "decoded"]
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` flags the 20% excluded from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = (
        NaiveBayesLanguageClassifier().fit(docs.filter(~is_held_out)).predict(docs)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return NearDedup().classes(read_corpus(spark, data_dir))


def fit_toxicity(spark: SparkSession, data_dir: str) -> ChainModel:
    """Fit a classifier chain on the corpus's two labeled categories: `junk`, then `toxic`."""
    junk = (1 - col("quality")).alias("junk")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", junk, "toxic")
    return ClassifierChain().fit(
        read_corpus(spark, data_dir), labels, ["junk", "toxic"]
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is rejected as `toxic`, and its probability per category."""
    scored = fit_toxicity(spark, data_dir).score(read_corpus(spark, data_dir))
    return scored.select(
        "doc_id",
        (col("probability.toxic") >= REJECTION_THRESHOLD).alias("toxic"),
        col("probability.toxic").alias("p_toxic"),
        col("probability.junk").alias("p_junk"),
    )


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of nearly equal byte size.

    The `law` column records the sharding strategy: balanced by bytes. Assignments aren't stable
    when a shard is added, so `grown_shard` is always null.
    """
    return assign_shards(read_corpus(spark, data_dir), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def find_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the remainder."""
    deduplicated = SubstringDedup().remove_repeats(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or edited, and report the best match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return Decontaminator().report(read_corpus(spark, data_dir), benchmark)


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and its representative."""
    return exact_duplicates(read_corpus(spark, data_dir))
