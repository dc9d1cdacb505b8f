"""Task-local suffix sorting using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import ranges, run_offsets, slice_by_size

# A sort key packs seven 9-bit symbols. The ninth bit distinguishes end of input from a zero byte.
GRAM = 7
WAVE_SUFFIXES = 1 << 14


def _leading_grams(data: np.ndarray) -> np.ndarray:
    """Encode the first `GRAM` bytes of each suffix as an order-preserving integer."""
    symbols = np.concatenate([data.astype(np.int64) + 1, np.zeros(GRAM, np.int64)])
    grams = np.zeros(len(data), np.int64)
    for offset in range(GRAM):
        grams <<= 9
        grams |= symbols[offset : offset + len(data)]
    return grams


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Suffixes are first bucketed by their leading q-gram. Each suffix has a bucket pointer and the
    length of that bucket's common prefix. A bucket is refined by sorting on the pointers of the
    suffixes that start just after this prefix, and its sub-buckets are refined in the same way.
    Pointers are updated in place and each batch of buckets is completed before the next, so later
    buckets often see final pointers and need only one pass.
    """
    grams = _leading_grams(data)
    order = np.argsort(grams)
    bucket_offsets = run_offsets(grams[order])
    sizes = np.diff(bucket_offsets)
    # The extra entry represents the empty suffix, which sorts first.
    pointers = np.zeros(len(data) + 1, np.int64)
    pointers[order] = np.repeat(bucket_offsets[:-1] + 1, sizes)
    prefix_lengths = np.full(len(data) + 1, GRAM)

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        """Refine the buckets at these suffix array indices and return the unresolved indices."""
        suffixes = order[indices]
        depths = prefix_lengths[suffixes]
        successors = suffixes + depths
        keys = pointers[suffixes] << 32 | pointers[successors]
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        depths = (depths + prefix_lengths[successors])[key_order]
        subbucket_offsets = run_offsets(keys[key_order])
        subbucket_sizes = np.diff(subbucket_offsets)
        order[indices], prefix_lengths[suffixes] = suffixes, depths
        pointers[suffixes] = np.repeat(
            indices[subbucket_offsets[:-1]] + 1, subbucket_sizes
        )
        return indices[
            np.repeat(subbucket_sizes > 1, subbucket_sizes) & (depths < depth)
        ]

    starts = bucket_offsets[:-1][sizes > 1]
    sizes = sizes[sizes > 1]
    for batch in slice_by_size(sizes, WAVE_SUFFIXES):
        unresolved = ranges(starts[batch], sizes[batch])
        while len(unresolved):
            unresolved = refine_buckets(unresolved)
    return order


def first_occurrences(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the smallest offset in `starts` for each distinct `length`-byte substring, sorted.

    Identical substrings are adjacent in the suffix array, so only adjacent entries are compared.
    """
    is_candidate = np.zeros(len(data), bool)
    is_candidate[starts] = True
    order = build_suffix_array(data, length)
    order = order[is_candidate[order]]
    substrings = sliding_window_view(data, length)[order].view(f"S{length}").ravel()
    return np.sort(np.minimum.reduceat(order, run_offsets(substrings)[:-1]))
