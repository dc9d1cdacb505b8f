"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input schema. Null text is treated as empty, long text is
not truncated, extra columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.corpus import read_corpus
from starcast.llm.decontamination import Decontaminator
from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.near_dedup import NearDedup
from starcast.llm.queries import fit_toxicity, load_word_codec
from starcast.session import build_session
from starcast.storage.scratch import materialize_result, eager_shuffle_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. No-op without labels."""
    return fit_toxicity(spark, corpus_dir).drop_rejected(docs, "toxic")


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Also drops rows with a null id and deduplicates rows that share an id.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (similarity >= 0.8)."""
    return NearDedup().drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. No-op if the corpus has no benchmark items."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus(spark, corpus_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, token `ids` and `decoded` text."""
    return load_word_codec().encode(docs, ["ids", "decoded"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, corpus_dir)
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize_result(
                spark, partial(stage, spark, docs, corpus_dir), name
            )
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder, and write the tokens to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
