"""Approximate equal-frequency binning that uses all rows and is independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    signum,
    struct,
    xxhash64,
)

# Range and resolution of the log-scale histogram on each side of a column's centre.
_OCTAVES = 64
_CELLS_PER_OCTAVE = 128


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return ascending edges between at most `max_bins` bins per column. Values must be finite.

    Uses exact counts on a fixed grid because quantile sketches depend on row order. The grid is
    logarithmic and centred on a row selected by hash, so it keeps its resolution when an outlier
    dominates a column's range. At most about 16,000 counts per column are collected to the driver.
    """
    stats = (
        array(min_by(name, xxhash64(*columns)), F.min(name), F.max(name))
        for name in columns
    )
    cells = []
    for i, (name, (centre, low, high)) in enumerate(
        zip(columns, df.agg(*stats).first())
    ):
        if low != high:
            offset = (col(name) - centre) / (high - low)
            log_offset = log2(greatest(F.abs(offset) * 2.0**_OCTAVES, lit(1.0)))
            cell = (signum(offset) * ceil(log_offset * _CELLS_PER_OCTAVE)).cast("int")
            value = col(name).cast("double").alias("value")
            cells.append(struct(lit(i).alias("column"), cell.alias("cell"), value))
    edges: dict[str, list[float]] = {name: [] for name in columns}
    if not cells:
        return edges
    grouped = df.select(inline(array(*cells))).groupBy("column", "cell")
    hist = np.array(
        sorted(grouped.agg(F.min("value"), F.max("value"), count("*")).collect())
    )
    for i in np.unique(hist[:, 0]):
        lows, highs, counts = hist[hist[:, 0] == i, 2:].T
        # Assign each cell to a bin by its midpoint rank, so a frequent value gets its own bin.
        bins = (np.cumsum(counts) - counts / 2) * max_bins // counts.sum()
        edges[columns[int(i)]] = ((highs[:-1] + lows[1:]) / 2)[
            np.diff(bins) > 0
        ].tolist()
    return edges
