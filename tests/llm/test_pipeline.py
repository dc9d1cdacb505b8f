"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from starcast.llm.corpus import read_corpus
from starcast.storage.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    random_text,
    create_stored_table,
    words,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the test corpus. IDs from 100 are labelled; "grunk" is a placeholder insult."""
    word_lists = [random.Random(i).choices(words(300, 0), k=60) for i in range(200)]
    texts = [" ".join(word_list) for word_list in word_lists]
    cases = [
        texts[0],
        f"{texts[1]} grunk",
        f" {texts[0]}",
        texts[3],
        replace_words(word_lists[3], {0}, 0),
    ]
    cases += [
        f"{texts[5]} {random_text(20, 1)}",
        None,
        "",
        " ".join(word_lists[8] * 2000),
    ]
    labelled = [(i, texts[i] + " grunk" * (i < 130)) for i in range(100, 200)]
    labels = [(i, 1, int(i < 130)) for i, _ in labelled]
    tables = {
        "documents": documents(
            spark, [*enumerate(cases), *labelled, (3, texts[3]), (None, "x")]
        ),
        "labels": create_stored_table(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_stored_table(
            spark, [(0, random_text(20, 1))], "item_id bigint, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs, dropped_ids = read_corpus(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            row.doc_id for row in docs.exceptAll(filtered_df).collect()
        }
        docs = filtered_df
    assert dropped_ids == {
        "toxicity": {1, *range(100, 130)},
        "exact_dedup": {0, 3, 7, None},
        "near_dedup": {4},
        "decontamination": {5},
    }


def test_run_encodes_documents_that_pass_all_filters(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder)
    actual = collect_by_id(
        encoded_df.select("doc_id", "n_tokens", length("decoded").alias("n_chars"))
    )
    assert set(actual) == {2, 3, 6, 8, *range(130, 200)}
    assert tuple(actual[6]) == (6, 0, 0) and actual[8].n_tokens >= 120_000


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).isEmpty()
