"""Vectorized 64-bit hashing of the words and n-grams in a block of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from starcast.llm.arrays import BLOCK_BYTES, lengths_to_offsets, slice_by_size

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Kana and Han are written without spaces, so each character is treated as a word.
_CJK_RANGE = 0x3040, 0x9FFF

CharacterPredicate = Callable[[np.ndarray], np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute the polynomial hash of each `symbols[start:end]` from a single prefix sum array."""
    powers = np.cumprod(np.full(len(symbols) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(int(GOLDEN_RATIO_64), -len(symbols), 1 << 64))
    return (
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of `n` consecutive word hashes into an n-gram hash."""
    count = max(len(words) - n + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(n):
        combined = combined * GOLDEN_RATIO_64 + words[offset : offset + count]
    return mix64(combined)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad it with a space on both sides, and return offsets and code points."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return lengths_to_offsets([len(text) for text in padded]), code_points


def classify_code_points(
    code_points: np.ndarray, predicate: CharacterPredicate
) -> np.ndarray:
    """Apply a predicate such as `np.strings.isalpha` to code points using a lookup table."""
    return predicate(
        np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    )[code_points]


def is_not_space(characters: np.ndarray) -> np.ndarray:
    """Flag non-whitespace characters, so that words keep their punctuation as in `str.split`."""
    return ~np.strings.isspace(characters)


def word_hashes(
    texts: Sequence[str],
    is_word_char: CharacterPredicate = np.strings.isalnum,
    stem: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and tokenize the texts, returning per-text offsets and word hashes.

    A word is a run of characters that satisfy `is_word_char`. If `stem` is set, only the first
    `stem` characters of each word are hashed.
    """
    offsets, code_points = to_code_points(texts)
    word_mask = classify_code_points(code_points, is_word_char)
    non_cjk_mask = word_mask & (
        (code_points < _CJK_RANGE[0]) | (code_points > _CJK_RANGE[1])
    )
    is_boundary = ~(non_cjk_mask[1:] & non_cjk_mask[:-1])
    starts = np.flatnonzero(is_boundary & word_mask[1:]) + 1
    ends = np.flatnonzero(is_boundary & word_mask[:-1]) + 1
    if stem:
        ends = np.minimum(ends, starts + stem)
    hashes = np.zeros(len(starts), np.uint64)
    for chunk in slice_by_size(np.diff(starts, append=len(code_points)), BLOCK_BYTES):
        start = starts[chunk.start]
        end = ends[chunk.stop - 1]
        hashes[chunk] = span_hashes(
            code_points[start:end] + 1, starts[chunk] - start, ends[chunk] - start
        )
    return np.searchsorted(starts, offsets), mix64(hashes)
