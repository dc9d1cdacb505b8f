"""NumPy and Arrow helpers for tasks.

Lists of unequal length are held as Arrow holds them: one flat array of values, and offsets such
that list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays over a block of this size stay in a core's cache, and outweigh NumPy's cost per call.
BLOCK_BYTES = 1 << 18
_ROW_BYTES = 256


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that touch or overlap. Both starts and ends must rise."""
    apart = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][apart]), np.append(
        ends[:-1][apart], ends[-1:]
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of an Arrow column of lists of numbers. A null list is empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), column.flatten().to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to less than `limit` plus the last item's."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about `limit` bytes of text; a longer text stays whole."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, limit
        ):
            yield batch[rows]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """The same rows in tables of about `n_bytes`, however small or large the batches are."""
    pending, size = [], 0
    for block in blocks(batches):
        pending.append(block)
        if (size := size + block.nbytes) >= n_bytes:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
