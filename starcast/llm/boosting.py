"""Gradient-boosted trees for binary classification, fit on a bounded sample and run in Spark SQL."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit

from starcast.llm.expressions import let
from starcast.llm.logistic import sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, one per row. Node i has children 2i + 1 and 2i + 2.

    An internal node routes a sample to the right if its feature value exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(x), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(x, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_internal].sum(1)

    def margin(self, x: Column) -> Column:
        """Return log-odds for an array column. The trees are one literal to keep the plan small."""
        fields = ("features", "thresholds", "leaves")
        n_internal = self.features.shape[1]
        field_values = (getattr(self, field).tolist() for field in fields)
        trees = [dict(zip(fields, tree)) for tree in zip(*field_values)]
        schema = (
            "features: array<int>, thresholds: array<double>, leaves: array<double>"
        )
        trees_col = from_json(lit(json.dumps(trees)), f"array<struct<{schema}>>")

        def get_leaf_value(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_right = row[tree["features"][node]] > tree["thresholds"][node]
                return 2 * node + 1 + go_right.cast("int")

            levels = array_repeat(lit(0), n_internal.bit_length())
            return tree["leaves"][aggregate(levels, lit(0), descend) - n_internal]

        def sum_leaf_values(row: Column) -> Column:
            return aggregate(
                trees_col, lit(0.0), lambda acc, tree: acc + get_leaf_value(tree, row)
            )

        return let(x, sum_leaf_values)


def fit_boosted_trees(
    x: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, step: float
) -> TreeEnsemble:
    """Fit boosted trees that minimize log loss, using Newton steps and quantile-binned splits."""
    n_features = x.shape[1]
    bin_edges = np.quantile(x, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bins = (x[:, :, None] > bin_edges).sum(2)
    flat_bins = bins + _BINS * np.arange(n_features)
    margins, trees = np.zeros(len(x)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        grad_stats = labels - probs, probs * (1 - probs)
        nodes, features, thresholds = np.zeros(len(x), np.intp), [], []
        for level in range(depth):
            shape = 2**level, n_features, _BINS
            hist_indices = (nodes[:, None] * n_features * _BINS + flat_bins).ravel()
            histograms = (
                np.bincount(hist_indices, stat.repeat(n_features), np.prod(shape))
                for stat in grad_stats
            )
            neg_grad, hess = (hist.reshape(shape).cumsum(2) for hist in histograms)
            gains = neg_grad**2 / (hess + _LEAF_PENALTY)
            gains += (neg_grad[:, :, -1:] - neg_grad) ** 2 / (
                hess[:, :, -1:] - hess + _LEAF_PENALTY
            )
            split_features, split_bins = np.divmod(
                gains.reshape(2**level, -1).argmax(1), _BINS
            )
            features.extend(split_features)
            thresholds.extend(bin_edges[split_features, split_bins])
            nodes = 2 * nodes + (
                bins[np.arange(len(x)), split_features[nodes]] > split_bins[nodes]
            )
        neg_grad, hess = (np.bincount(nodes, stat, 2**depth) for stat in grad_stats)
        leaves = step * neg_grad / (hess + _LEAF_PENALTY)
        margins += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return TreeEnsemble(*map(np.array, zip(*trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def threshold_for_precision(
    probs: np.ndarray, precision: float, min_threshold: float
) -> float:
    """Return the lowest threshold, at least `min_threshold`, that achieves the expected precision.

    The probabilities must be calibrated. If none reaches `precision`, return `precision` itself.
    """
    sorted_probs = np.sort(probs[probs >= min_threshold])[::-1]
    meets_precision = np.cumsum(sorted_probs) >= precision * np.arange(
        1, len(sorted_probs) + 1
    )
    if not meets_precision.any():
        return precision
    return (
        min_threshold
        if meets_precision.all()
        else float(np.nextafter(sorted_probs[meets_precision.sum()], 1))
    )
