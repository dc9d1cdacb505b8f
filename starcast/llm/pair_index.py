"""Vectorized byte-pair encoding (BPE) merges, using an inverted index of pair positions."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from starcast.llm.arrays import run_offsets

_TOMBSTONE = -1


class MergeRules:
    """BPE merge rules as `(left, right, merged)` token ids, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]] | np.ndarray) -> None:
        self.rules = np.asarray(rules, np.int32).reshape(-1, 3)
        keys = _pair_keys(self.rules[:, 0], self.rules[:, 1])
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]

    def build_on_earlier_ranks(self) -> bool:
        """Return whether no merge produces a token used by an earlier one, as training ensures."""
        ranks = np.arange(len(self.rules))
        producer_ranks = np.full(self.rules.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, self.rules[:, 2], ranks)
        return bool((producer_ranks[self.rules[:, :2]] < ranks[:, None]).all())


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _leftmost_of_overlapping(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first, third, etc. overlapping pair in each run of one symbol."""
    indices = np.arange(len(left_pos))
    is_run_start = np.append(True, left_pos[1:] != right_pos[:-1])
    return (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0


def apply_merges(
    merges: MergeRules, offsets: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible merges to non-empty words and return the new offsets and tokens.

    Words are stored as linked lists in a single array, and an index maps each rank to all positions
    of its pair. The lowest pending rank is applied at all its positions at once, and only adjacent
    pairs are reindexed. Stale entries are discarded lazily when their rank is popped from the heap.
    """
    sentinel = len(tokens)
    symbols = np.append(tokens, _TOMBSTONE).astype(np.int32)
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[sentinel] = sentinel
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        has_rule, ranks = merges.find(symbols[positions], symbols[next_pos[positions]])
        rank_order = np.argsort(ranks)
        positions = positions[has_rule][rank_order]
        ranks = ranks[rank_order]
        runs = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in positions_by_rank:
                positions_by_rank[rank] = []
                heapq.heappush(rank_heap, rank)
            positions_by_rank[rank].append(positions[start:end])

    for chunk in np.array_split(
        np.arange(sentinel, dtype=np.int32), sentinel // 500_000 + 1
    ):
        index_pairs(chunk)
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left, right, merged = merges.rules[rank].tolist()
        left_pos = np.concatenate(positions_by_rank.pop(rank))
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            left_pos = np.unique(left_pos)
            left_pos = left_pos[_leftmost_of_overlapping(left_pos, next_pos[left_pos])]
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = merged, _TOMBSTONE
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        index_pairs(np.concatenate([prev_pos[left_pos], left_pos]))

    remaining = np.flatnonzero(symbols != _TOMBSTONE)
    return np.searchsorted(remaining, offsets), symbols[remaining]
