"""Helpers for generating synthetic documents and reading a corpus without Spark."""

import random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from starcast.operators.frames import create_small_df
from starcast.storage.scratch import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "anchor bucket class_id count data digest ids kept kind row score size start".split()


def words(n, seed):
    """Generate `n` random words; different seeds produce dissimilar lists."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(n)
    ]


def random_text(n, seed):
    return " ".join(words(n, seed))


def replace_words(original, positions, seed):
    """Join the words into a text, substituting random words at the given positions."""
    replacements = iter(words(len(original), f"edit {seed}"))
    return " ".join(
        next(replacements) if i in positions else word
        for i, word in enumerate(original)
    )


def create_stored_table(spark, rows, schema):
    """Materialize the rows as a table split across three files."""
    return materialize(create_small_df(spark, rows, schema).repartition(3), "test-rows")


def documents(spark, rows):
    """Build a documents table with extra columns that conflict with the operators' own.

    Accepts `(doc_id, text)` tuples or plain texts, which are numbered from 0.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    df = create_stored_table(spark, rows, "doc_id bigint, text string")
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df):
    """Collect rows into a dict keyed by `doc_id`, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_rows(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(folder)}
