"""Smith-Waterman local alignment of two sequences of word hashes."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def may_reach_score(query: np.ndarray, passage: np.ndarray, min_score: float) -> bool:
    """Cheaply check whether a local alignment could reach `min_score`, with no false negatives.

    Only words present in both sequences can match, each at most once. Every other word in the
    aligned span of the passage incurs a mismatch or gap penalty.
    """
    passage_words = set(passage.tolist())
    shared_words = [word for word in query.tolist() if word in passage_words]
    if MATCH * len(shared_words) < min_score:
        return False
    word_scores = np.where(np.isin(passage, shared_words), MATCH, max(MISMATCH, GAP))
    prefix_sums = np.append(0, np.cumsum(word_scores))
    return bool((prefix_sums - np.minimum.accumulate(prefix_sums)).max() >= min_score)


def find_best_local_alignment(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int]:
    """Return the best local alignment's score and its end offset in the passage.

    Only one row of the scoring matrix is kept in memory. With a linear gap penalty, gaps within a
    row reduce to a running maximum, so each row takes a few vectorized operations.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row, best_scores = np.zeros((2, len(passage) + 1), np.int64)
    for word in query:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())
