"""Bloom filtering to drop non-matching rows before a shuffle join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starcast.operators.salting import get_broadcast_threshold

KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MAX_WORDS = 1_000_000

# Number of hash bits needed to index a bit in a 64-bit word.
_BIT_INDEX_WIDTH = 6


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of `df` that match `keys_df` on its columns, plus some false positives.

    The keys are broadcast as a blocked Bloom filter (Putze et al., 2007) of at most `MAX_WORDS`
    words. The false positive rate rises as the filter saturates. If broadcast joins are disabled,
    `df` is returned unfiltered.
    """
    if get_broadcast_threshold(df.sparkSession) < 0:
        return df
    n_words = min(MAX_WORDS, keys_df.count() // KEYS_PER_WORD + 1)
    digest = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    word_index = pmod(shiftright(digest, BITS_PER_KEY * _BIT_INDEX_WIDTH), n_words)
    offsets = (
        pmod(shiftright(digest, i * _BIT_INDEX_WIDTH), 64) for i in range(BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bits = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    mask = reduce(Column.bitwiseOR, bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "semi")
