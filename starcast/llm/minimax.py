"""Minimax contiguous partitioning of a sequence that is too large to collect to the driver.

The sequence is represented by its boundaries: the prefix sum after each item. A greedy feasibility
check only needs the boundaries adjacent to its cut points, so the search starts from a coarse
summary and queries Spark for more detail only where that summary is inconclusive.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

# An inclusive (first, last) range of boundaries whose interior values aren't collected yet.
Cell = tuple[int, int]

CELLS_PER_SCAN = 64


class BoundaryIndex:
    """Lazily refined index over a materialized, increasing `border` column that ends at `total`.

    Each scan collects at most `CELLS_PER_SCAN * fan_out` cells and narrows every cell it reads
    by a factor of `fan_out`, so the number of scans is logarithmic in the total.
    """

    def __init__(self, boundaries: DataFrame, total: int, fan_out: int = 2048) -> None:
        self._borders = boundaries
        self._total = total
        self._fan_out = fan_out
        self._cells: list[Cell] = [(0, 0), (1, total)]
        self._refine([(1, total)])

    def _refine(self, cells: list[Cell]) -> None:
        """Split up to `CELLS_PER_SCAN` of the given cells into narrower ones in a single scan."""
        cells = sorted(set(cells))[:CELLS_PER_SCAN]
        boundary = col("border")
        cell_filters = [boundary.between(first, last) for first, last in cells]
        subcell_keys = [
            when(
                in_cell,
                boundary - (boundary - first) % ((last - first) // self._fan_out + 1),
            )
            for in_cell, (first, last) in zip(cell_filters, cells)
        ]
        grouped = self._borders.filter(reduce(or_, cell_filters)).groupBy(
            coalesce(*subcell_keys).alias("part")
        )
        subcells = grouped.agg(F.min(boundary), F.max(boundary)).collect()
        self._cells = sorted(
            {*self._cells} - {*cells} | {(low, high) for _, low, high in subcells}
        )

    def _fill(
        self, capacity: int, n_partitions: int, hopeful: bool
    ) -> tuple[list[int], list[Cell]]:
        """Fill partitions greedily; return the cut points and the cells where they were estimated.

        Estimates are upper bounds on the true cuts if `hopeful` is set, and lower bounds otherwise.
        """
        cuts, unresolved, start = [], [], 0
        while start < self._total and len(cuts) < n_partitions:
            cell_idx = bisect_right(self._cells, (start, self._total)) - 1
            if start == self._cells[cell_idx][1]:
                next_boundary = self._cells[cell_idx + 1][0]
            else:
                next_boundary = self._cells[cell_idx][1] if hopeful else start
                unresolved.append(self._cells[cell_idx])
            limit = start + capacity
            first, last = self._cells[
                bisect_right(self._cells, (limit, self._total)) - 1
            ]
            if limit < last:
                unresolved.append((first, last))
                last = limit if hopeful else first
            cuts.append(start := max(last, next_boundary))
        return cuts, unresolved

    def greedy_cuts(self, capacity: int, n_partitions: int) -> list[int]:
        """Return the cut points when each partition takes as many items as fit (at least one)."""
        while True:
            upper_cuts, upper_unresolved = self._fill(
                capacity, n_partitions, hopeful=True
            )
            lower_cuts, lower_unresolved = self._fill(
                capacity, n_partitions, hopeful=False
            )
            if lower_cuts == upper_cuts:
                return upper_cuts
            self._refine(upper_unresolved + lower_unresolved)

    def suffices(self, capacity: int, n_partitions: int) -> bool:
        """Return whether `greedy_cuts` covers all items. Only scans near the optimal capacity."""
        while True:
            upper_cuts, upper_unresolved = self._fill(
                capacity, n_partitions, hopeful=True
            )
            lower_cuts, lower_unresolved = self._fill(
                capacity, n_partitions, hopeful=False
            )
            if lower_cuts[-1] == self._total or upper_cuts[-1] < self._total:
                return lower_cuts[-1] == self._total
            self._refine(upper_unresolved + lower_unresolved)

    def minimax_cuts(self, n_partitions: int) -> list[int]:
        """Binary search for the smallest feasible capacity and return its greedy cut points.

        An item larger than that capacity gets its own partition. This minimizes the largest
        partition without letting one oversized item inflate the others to its size.
        """
        infeasible, feasible = -1, self._total
        while feasible - infeasible > 1:
            capacity = (infeasible + feasible) // 2
            if self.suffices(capacity, n_partitions):
                feasible = capacity
            else:
                infeasible = capacity
        return self.greedy_cuts(feasible, n_partitions)
