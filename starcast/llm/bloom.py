"""A size-bounded Bloom filter, built with Spark and probed with NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, shiftright

BITS_PER_VALUE = 256
MAX_BITS = 1 << 27

# The values are already hashes, so each probe uses a different bit range instead of rehashing.
_SHIFTS = 0, 12, 24, 36


def broadcast_bloom_filter(
    rows: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of `column` and return a probe function for use in tasks.

    The function returns the indices of hashes that may be in the column, with no false negatives.
    The broadcast is capped at 16 MB, so the false positive rate rises for very large inputs.
    """
    n_bits = min(MAX_BITS, BITS_PER_VALUE << rows.count().bit_length())
    probes = [shiftright(column, shift).bitwiseAND(n_bits - 1) for shift in _SHIFTS]
    bitset_words = (
        rows.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitset_words["cell"].to_numpy()] = bitset_words["bits"].to_numpy()
    broadcast_bitset = rows.sparkSession.sparkContext.broadcast(bitset)

    def find_candidate_indices(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bits = hashes[indices] >> shift & (n_bits - 1)
            indices = indices[broadcast_bitset.value[bits >> 6] >> (bits & 63) & 1 == 1]
        return indices

    return find_candidate_indices
