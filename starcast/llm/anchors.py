"""Split bytes into runs of windows that share an anchor, or minimizer (Roberts et al., 2004)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starcast.llm.hashing import span_hashes

# Cap the run length, since a long repetition of one byte or word has the same anchor throughout.
MAX_WINDOWS_PER_RUN = 128


class AnchoredRuns(NamedTuple):
    """The text index, window range (end exclusive) and anchor hash of each run.

    A run can contain duplicate windows only if it is `periodic`.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_anchored_runs(
    offsets: np.ndarray, data: np.ndarray, window_size: int, gram: int
) -> AnchoredRuns:
    """Find runs in texts at least one window long. An anchor is a window's minimum q-gram hash."""
    gram_hashes = span_hashes(data, slice(None, -gram), slice(gram, None))
    anchors = _sliding_minimum(gram_hashes, window_size - gram + 1)
    window_limits = offsets[1:] - window_size + 1

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[window_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    for run in np.flatnonzero(np.diff(boundaries) > MAX_WINDOWS_PER_RUN):
        is_boundary[boundaries[run] : boundaries[run + 1] : MAX_WINDOWS_PER_RUN] = True
    boundaries = np.flatnonzero(is_boundary)

    # Between two equal windows, the minimum q-gram leaves the window but the anchor is unchanged.
    anchor_repeats = (gram_hashes[: len(anchors)] == anchors) & ~is_boundary[
        1 : len(anchors) + 1
    ]
    periodic = np.diff(np.searchsorted(np.flatnonzero(anchor_repeats), boundaries)) > 0

    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[1:] <= window_limits[text_indices]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    return AnchoredRuns(
        text_indices[in_bounds],
        starts,
        ends,
        anchors[starts].view(np.int64),
        periodic[in_bounds],
    )
