"""Exact deduplication using content-defined chunking, implemented in pure Spark SQL.

Texts are split into chunks at content-defined boundaries. Distinct chunks are shuffled once to
detect fingerprint collisions and ensure that each chunk ID is unique. Each document is then
represented by its recipe: the ordered list of its chunk IDs, about 1% of the original size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    decode,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from starcast.llm.corpus import deduplicate_by_id, texts, without
from starcast.operators.salting import salted_lookup
from starcast.storage.scratch import materialize

IGNORED_CHARACTERS = r"[\x20\x09-\x0D]+"
MIN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 4096


def _low_bits_pattern(low_bits: int) -> str:
    return "[" + "".join(rf"\x{byte:02x}" for byte in range(low_bits, 256, 8)) + "]"


def content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks, returned as strings with one character per byte.

    The hash of a 25-byte sliding window consists of the low three bits of its first, middle and
    last bytes. A chunk ends when the hash equals one fixed value out of 512, so an edit only
    shifts nearby boundaries. Bytes 12 apart have the same offset within their characters for any
    character width from one to four bytes, so boundaries occur in every Unicode script.
    """
    boundary = ".{11}".join(map(_low_bits_pattern, (5, 1, 3)))
    body = f".{{{MIN_CHUNK_BYTES - 25},{MAX_CHUNK_BYTES - 25}}}?"
    pattern = f"(?s){body}{boundary}|.{{1,{MAX_CHUNK_BYTES}}}"
    return regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), lit(pattern), 0
    )


def _find_colliding_chunks(chunks: DataFrame) -> DataFrame:
    """Return all but the first distinct chunk per fingerprint, numbered from 1 in `variant`.

    Identical chunks are combined map-side. The window sorts only distinct chunks, and there is
    almost always just one per fingerprint.
    """
    # distinct() compares full chunks; after that, digests are enough to identify them.
    digests = (
        chunks.select("fingerprint", "chunk")
        .distinct()
        .select("fingerprint", _chunk_digest())
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("digest")) - 1
    return digests.withColumn("variant", variant).filter(col("variant") > 0)


def _chunk_digest() -> Column:
    return unhex(sha2("chunk", 256)).alias("digest")


def build_chunk_recipes(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return each document's `recipe`, `n_chars` and normalized text hash (`text_sha256`).

    A chunk ID is a (fingerprint, variant) pair. Lowering `fingerprint_bits` produces more
    variants but never changes which recipes are equal.
    """
    normalized = texts(deduplicate_by_id(docs)).select(
        "doc_id",
        length("text").alias("n_chars"),
        regexp_replace("text", IGNORED_CHARACTERS, "").alias("text"),
    )
    exploded = posexplode_outer(content_defined_chunks(col("text"))).alias(
        "place", "chunk"
    )
    # Hash the text before exploding; in the same projection it would be recomputed per chunk.
    chunks = (
        normalized.withColumn("text_sha256", sha2("text", 256))
        .select("doc_id", "n_chars", "text_sha256", exploded)
        .withColumn("fingerprint", shiftright(xxhash64("chunk"), 64 - fingerprint_bits))
    )
    collisions = materialize(_find_colliding_chunks(chunks), "colliding-chunks")
    if collisions.isEmpty():
        with_variants = chunks.withColumn("variant", lit(0))
    else:
        digests = materialize(
            chunks.withColumn("digest", _chunk_digest()).drop("chunk"), "chunks"
        )
        with_variants = salted_lookup(
            digests, collisions, "fingerprint", "digest"
        ).fillna(0, "variant")
    sorted_chunks = sort_array(collect_list(struct("place", "fingerprint", "variant")))
    recipe = transform(sorted_chunks, lambda chunk: chunk.dropFields("place"))
    return with_variants.groupBy("doc_id", "n_chars", "text_sha256").agg(
        recipe.alias("recipe")
    )


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group documents with identical text, ignoring ASCII whitespace.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document. Each
    group keeps the document with the most code points, with ties broken by the smallest ID. Null,
    empty and blank texts form a single group. Long texts are not truncated. Null and duplicate IDs
    are handled as in `deduplicate_by_id`, and other columns are ignored. Empty input produces an
    empty result.
    """
    recipes = materialize(build_chunk_recipes(docs, fingerprint_bits), "recipes")
    groups = recipes.groupBy("recipe").agg(
        min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    return salted_lookup(
        recipes, materialize(groups, "equal-recipes"), "recipe"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates identified by `exact_duplicates`, preserving all columns."""
    return without(docs, lambda: exact_duplicates(docs).filter("NOT kept"))
