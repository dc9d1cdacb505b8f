"""Distributed histogram-based training of boosted regression trees (Ke et al., 2017).

Examples are cached as blocks of byte-sized bin indices with their residuals. Each pass adds one
level to the current tree of every model. Only the smaller child of each split is aggregated; its
sibling is derived from the parent by histogram subtraction. Residuals are quantized to a grid on
which floating-point sums are exact, so the trees are independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from starcast.operators.vectors import to_matrix

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 2_000_000
_BATCHES_PER_BLOCK = 6
_MAX_COLLECTED = 64
# Recompute residuals from the source table after this many trees to bound the RDD lineage.
_MAX_LINEAGE = 32

# (bins by feature, weights, residuals by model). Each array has one column per example.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Tree depth, then each node's split feature, threshold and left child. Leaves point to themselves.
RoutingTable = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# A tree's routing table and one value per node.
RoutedValues = tuple[RoutingTable, np.ndarray]


@dataclass
class Node:
    """A tree node. Rows whose `feature` bin is <= `cut` go to node `left`, others to `left + 1`."""

    weight: float
    mean: float
    feature: int = 0
    cut: int = 0
    left: int | None = None
    gain: float = 0.0


class Tree:
    """A regression tree that predicts mean residuals and is grown level-wise."""

    def __init__(self, max_depth: int, min_weight: float, grid: float) -> None:
        self.max_depth = max_depth
        self.min_weight = min_weight
        self.grid = grid
        self.nodes: list[Node] = []
        self.depth = 0
        # Nodes to aggregate next and, except for the root, their (sibling, parent histogram).
        self.counted = [0]
        self._siblings: list[tuple[int, np.ndarray]] = []

    def routes(self) -> RoutingTable:
        """Return the current splits as a routing table for the executors."""
        leaf_cut = np.iinfo(np.intp).max
        entries = [
            (
                (0, leaf_cut, i)
                if node.left is None
                else (node.feature, node.cut, node.left)
            )
            for i, node in enumerate(self.nodes)
        ]
        return self.depth, *np.array(entries, np.intp).reshape(-1, 3).T.copy()

    def request(self) -> RoutedValues:
        """Return the routes and each node's histogram index in the next pass (-1 if skipped)."""
        slots = np.full(max(len(self.nodes), 1), -1)
        slots[self.counted] = range(len(self.counted))
        return self.routes(), slots

    def grow(self, histograms: np.ndarray) -> None:
        """Add a level using the weight and residual histograms of the requested nodes."""
        level = list(zip(self.counted, histograms))
        level += [
            (i, parent - child)
            for (i, parent), child in zip(self._siblings, histograms)
        ]
        if not self.nodes:
            weight, total = histograms[0, :, 0].sum(axis=1)
            self.nodes.append(Node(weight, total / weight))
        self.counted, self._siblings = [], []
        if self.depth < self.max_depth:
            self.depth += 1
            for i, histogram in level:
                self._split(self.nodes[i], histogram)

    def _split(self, node: Node, histogram: np.ndarray) -> None:
        left_sums = histogram.cumsum(axis=2)
        weights, totals = np.stack(
            [left_sums, left_sums[:, :, -1:] - left_sums], axis=1
        )
        means = totals / np.maximum(weights, 1)
        mean_diffs = np.abs(means[0] - means[1])
        is_valid = (weights.min(axis=0) >= max(self.min_weight, 1)) & (
            mean_diffs > 2 * self.grid
        )
        gains = np.where(
            is_valid, weights[0] * weights[1] * (mean_diffs / node.weight) ** 2, 0
        )
        feature, cut = map(int, np.unravel_index(gains.argmax(), gains.shape))
        if gains[feature, cut] == 0:
            return
        left = len(self.nodes)
        node.feature, node.cut, node.left, node.gain = (
            feature,
            cut,
            left,
            gains[feature, cut],
        )
        self.nodes += map(Node, weights[:, feature, cut], means[:, feature, cut])
        if self.depth < self.max_depth:
            smaller_child = int(weights[:, feature, cut].argmin())
            self.counted.append(left + smaller_child)
            self._siblings.append((left + 1 - smaller_child, histogram))


def boost(
    rows: DataFrame,
    n_rows: int,
    n_bins: int,
    bound: float,
    depths: Sequence[int],
    rates: Sequence[float],
    min_weight: float,
) -> list[list[Tree]]:
    """Train one ensemble per depth, with one tree for each learning rate in `rates`.

    `rows` has one bin column per feature, then the label, then a count used as the weight. The
    weighted residuals of any subset of rows must not sum to more than `bound`.
    """
    grid = 2.0 ** (math.frexp(bound)[1] - 52)
    base_rdd = _build_blocks(rows, n_rows, n_bins, len(depths))
    models: list[list[Tree]] = [[] for _ in depths]
    steps: list[list[RoutedValues]] = []
    cached: list[RDD] = []
    try:
        for i, rate in enumerate(rates):
            source, pending = (
                (cached[-1], steps[-1:]) if i % _MAX_LINEAGE else (base_rdd, steps[:])
            )
            blocks = source.map(partial(_update_residuals, pending))
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            trees = [Tree(depth, min_weight, grid) for depth in depths]
            while requests := {
                m: tree.request() for m, tree in enumerate(trees) if tree.counted
            }:
                partials = blocks.mapPartitions(
                    partial(_build_histograms, requests, n_bins, grid)
                )
                for m, histograms in _added(partials).items():
                    trees[m].grow(histograms)
            if len(cached) > 1:
                cached.pop(0).unpersist()
            means = (np.array([node.mean for node in tree.nodes]) for tree in trees)
            steps.append(
                [(tree.routes(), rate * mean) for tree, mean in zip(trees, means)]
            )
            for model, tree in zip(models, trees):
                model.append(tree)
    finally:
        for blocks in cached:
            blocks.unpersist()
    return models


def _build_blocks(rows: DataFrame, n_rows: int, n_bins: int, n_models: int) -> RDD:
    """Pack rows into blocks, repartitioning evenly because every pass waits for its largest task."""
    dtype = np.min_scalar_type(n_bins)
    n_features = len(rows.columns) - 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, values = np.hsplit(to_matrix(batch.columns), [n_features])
            yield pa.record_batch(
                {"bins": [bins.astype(dtype).tobytes()], "y": [values.tobytes()]}
            )

    def unpack(batches: Iterable[tuple[bytes, bytes]]) -> Iterator[Block]:
        batches = iter(batches)
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            bins, values = map(b"".join, zip(*chunk))
            labels, weights = np.frombuffer(values).reshape(-1, 2).T
            yield (
                np.frombuffer(bins, dtype).reshape(-1, n_features).T.copy(),
                weights.astype(np.min_scalar_type(int(weights.max()))),
                np.tile(labels, (n_models, 1)),
            )

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    n_tasks = min(n_waves * n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    packed = rows.mapInArrow(pack, "bins binary, y binary")
    return packed.repartition(n_tasks).rdd.mapPartitions(unpack)


def _route_to_nodes(routes: RoutingTable, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each example reaches."""
    depth, features, cuts, lefts = routes
    n = bins.shape[1]
    if depth == 0:
        return np.zeros(n, np.intp)
    nodes = lefts[0] + (bins[features[0]] > cuts[0])
    offsets = features * n
    indices = np.arange(n)
    for _ in range(depth - 1):
        nodes = lefts.take(nodes) + (
            bins.take(offsets.take(nodes) + indices) > cuts.take(nodes)
        )
    return nodes


def _update_residuals(steps: Sequence[Sequence[RoutedValues]], block: Block) -> Block:
    bins, weights, residuals = block
    for step in steps:
        residuals = residuals - [
            values.take(_route_to_nodes(routes, bins)) for routes, values in step
        ]
    return bins, weights, residuals


def _build_histograms(
    requests: dict[int, RoutedValues], n_bins: int, grid: float, blocks: Iterable[Block]
) -> Iterator[dict[int, np.ndarray]]:
    """Yield per-model sums indexed by (requested node, weight/weighted residual, feature, bin)."""
    histograms: dict[int, np.ndarray] = {}
    for bins, weights, residuals in blocks:
        for model, (routes, slots) in requests.items():
            n_nodes = slots.max() + 1
            row_slots = slots.take(_route_to_nodes(routes, bins))
            if model not in histograms:
                histograms[model] = np.zeros((n_nodes, 2, len(bins), n_bins))
            active = np.flatnonzero(row_slots >= 0)
            offsets = row_slots.take(active) * n_bins
            weight = weights.take(active).astype(float)
            weighted_residual = (
                np.rint(residuals[model].take(active) * weight / grid) * grid
            )
            for feature, column in enumerate(bins):
                flat_indices = offsets + column.take(active)
                for stat, values in enumerate((weight, weighted_residual)):
                    bin_sums = np.bincount(flat_indices, values, n_nodes * n_bins)
                    histograms[model][:, stat, feature] += bin_sums.reshape(
                        n_nodes, n_bins
                    )
    yield histograms


def _added(partials: RDD) -> dict[int, np.ndarray]:
    def merge(
        a: dict[int, np.ndarray], b: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return {model: a.get(model, 0) + b.get(model, 0) for model in a | b}

    depth = math.ceil(math.log(partials.getNumPartitions(), _MAX_COLLECTED))
    return partials.treeReduce(merge, depth) if depth > 1 else partials.reduce(merge)
