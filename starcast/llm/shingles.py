"""ProbMinHash signatures (Ertl, 2020) and exact similarity for weighted word shingles.

The metric is the probability Jaccard similarity (Moulton and Jiang, 2018), which reduces to
standard Jaccard similarity when no shingle repeats within a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from starcast.llm import arrays
from starcast.llm.hashing import (
    GOLDEN_RATIO_64,
    gram_hashes,
    is_not_space,
    mix64,
    word_hashes,
)

# Floating-point tolerance, so a similarity equal to the threshold passes despite rounding.
TOLERANCE = 1e-9
_COLUMNS_PER_PRODUCT = 2048
_SHINGLES_PER_BATCH = 1 << 16


def _update_minhash_slots(
    text_ids: np.ndarray,
    seeds: np.ndarray,
    rates: np.ndarray,
    min_times: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Sample arrivals for a batch of shingles and record each slot's earliest one in place."""
    n_slots = min_times.shape[1]
    elapsed = np.zeros(len(seeds))
    n_drawn = 0
    while len(seeds):
        # Short texts need hundreds of arrivals per shingle, so draw more on each iteration.
        draws = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)
        bits = mix64(seeds + draws[:, None] * GOLDEN_RATIO_64).view(np.int64)
        uniform = ((bits & (2**40 - 1)) + 0.5) / 2**40
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rates
        slots = text_ids * n_slots + ((bits >> 40 & (2**24 - 1)) * n_slots >> 24)
        np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
        is_min = min_times.take(slots) == times
        signatures.put(slots[is_min], np.broadcast_to(seeds, slots.shape)[is_min])
        active = times[-1] < min_times.max(1)[text_ids]
        text_ids = text_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        elapsed = times[-1][active]
        n_drawn += len(draws)


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct shingle `hashes` and their `weights` for each text in a batch."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], n_words: int) -> Shingles:
        """Build shingles from lowercased, whitespace-tokenized texts.

        A text shorter than `n_words` becomes a single shingle. Weights are `1 + log(count)`, so
        one heavily repeated phrase doesn't make two unrelated texts look similar.
        """
        offsets, words = word_hashes(texts, is_not_space)
        ngrams = gram_hashes(words, n_words)
        per_text = [
            (
                np.sort(ngrams[start : end - n_words + 1])
                if end - start >= n_words
                else gram_hashes(words[start:end], end - start)
            )
            for start, end in pairwise(offsets.tolist())
        ]
        offsets, hashes = arrays.lengths_to_offsets(
            list(map(len, per_text))
        ), np.concatenate(per_text)
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = hashes[1:] != hashes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        weights = 1 + np.log(np.diff(boundaries))
        return cls(
            np.searchsorted(boundaries, offsets), hashes[boundaries[:-1]], weights
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute one ProbMinHash signature row per text.

        Two signatures match in a slot with probability equal to the texts' similarity.

        Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned
        to a random slot, which keeps the shingle with the earliest arrival. Sampling stops once a
        shingle's arrival time exceeds all of its text's slot minima, as it can't update any slot.
        """
        min_times = np.full((len(self), n_slots), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        text_ids = arrays.owners(self.offsets)
        for start in range(0, len(text_ids), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            _update_minhash_slots(
                text_ids[batch],
                self.hashes[batch],
                self.weights[batch],
                min_times,
                signatures,
            )
        return signatures

    def similarity(self, left: int, right: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at two indices.

        This is the sum of `1 / sum_j max(a_j / a_i, b_j / b_i)` over common shingles i. After
        sorting by `a / b`, the maximum is the `b` term before i and the `a` term from i onward,
        so prefix sums replace the inner loop.
        """
        (a_hashes, a_weights), (b_hashes, b_weights) = self[left], self[right]
        b_indices = np.searchsorted(b_hashes, a_hashes).clip(max=len(b_hashes) - 1)
        is_common = b_hashes[b_indices] == a_hashes
        a = a_weights[is_common]
        b = b_weights[b_indices[is_common]]
        order = np.argsort(a / b)
        a, b = a[order], b[order]
        a_sums = a_weights.sum() - (np.cumsum(a) - a)
        b_sums = b_weights.sum() - b.sum() + (np.cumsum(b) - b)
        return float(np.sum(1 / (a_sums / a + b_sums / b)))

    def similarity_bounds(self) -> np.ndarray:
        """Compute pairwise similarity upper bounds, which are exact when no shingle repeats.

        If the common shingles account for fractions s and t of the two texts' total weights, the
        similarity is at most `1 / (1/s + 1/t - 1)`. Matrix products give all of these fractions.
        """
        order = np.argsort(self.hashes)
        counts = np.diff(arrays.run_offsets(self.hashes[order]))
        order = order[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        text_ids = arrays.owners(self.offsets)[order]
        weights = self.weights[order]
        offsets = arrays.lengths_to_offsets(counts)
        overlap = np.zeros((len(self), len(self)))
        for start in range(0, len(counts), _COLUMNS_PER_PRODUCT):
            batch_offsets = offsets[start : start + _COLUMNS_PER_PRODUCT + 1]
            entries = slice(batch_offsets[0], batch_offsets[-1])
            matrix = np.zeros((len(self), len(batch_offsets) - 1))
            matrix[text_ids[entries], arrays.owners(batch_offsets)] = weights[entries]
            overlap += matrix @ np.sign(matrix).T
        total_weights = np.add.reduceat(self.weights, self.offsets[:-1])
        inverse_fractions = total_weights[:, None] / np.maximum(overlap, TOLERANCE)
        return 1 / (inverse_fractions + inverse_fractions.T - 1)

    def joining_links(
        self, labels: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges, as label pairs, between clusters with similar texts."""
        labels = labels.copy()
        candidate_pairs = np.triu(self.similarity_bounds() >= threshold - TOLERANCE, 1)
        for left, is_candidate in enumerate(candidate_pairs):
            for right in np.flatnonzero(is_candidate & (labels != labels[left])):
                a, b = int(labels[left]), int(labels[right])
                if a != b and self.similarity(left, right) >= threshold - TOLERANCE:
                    labels[labels == b] = a
                    yield a, b
