"""Gradient-boosted regression trees with squared loss, trained on histograms, scored by MLlib."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop, when

from starcast.functions.nulls import all_not_null
from starcast.models.base import LABEL, Model, UntrainedModel
from starcast.models.histograms import boost
from starcast.models.tree_export import to_mllib_model
from starcast.operators.binning import compute_quantile_edges
from starcast.storage import files
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.versions import Version

# Maps each feature, in input order, to its interior bin edges.
Edges = dict[str, list[float]]

_FEATURES_COL = "_features"
_WEIGHT_COL = "_weight"
_PREDICTION_COL = "_tree_sum"


def _bin_columns(edges: Edges) -> list[str]:
    return [f"_bin_{name}" for name in edges]


def _with_bins(rows: DataFrame, edges: Edges) -> DataFrame:
    # Bucketizer requires at least two bins; the extra edge ensures that for constant features.
    splits = [
        [-math.inf, *interior, sys.float_info.max, math.inf]
        for interior in edges.values()
    ]
    bins = _bin_columns(edges)
    binned = Bucketizer(
        splitsArray=splits, inputCols=list(edges), outputCols=bins
    ).transform(rows)
    # Adding 0 drops the column metadata, so the trees treat bins as ordered, not categorical.
    return binned.withColumns({name: col(name) + 0 for name in bins})


def _with_feature_vector(binned: DataFrame, edges: Edges) -> DataFrame:
    bins = _bin_columns(edges)
    assembler = VectorAssembler(
        inputCols=bins, outputCol=_FEATURES_COL, handleInvalid="keep"
    )
    return assembler.transform(binned).drop(*bins)


@dataclass(frozen=True)
class BinnedExamples:
    """`n` examples aggregated into `n_rows` weighted rows, materialized for reuse across fits."""

    edges: Edges
    rows: DataFrame
    n_rows: int
    n: int
    largest_label: float


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and the bin edges of its features."""

    kind: ClassVar[str] = "boosted_trees"

    trees: GBTRegressionModel
    edges: Edges

    def _inputs(self, rows: DataFrame) -> DataFrame:
        return _with_feature_vector(_with_bins(rows, self.edges), self.edges)

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column; null if any feature is null."""
        return self._score(self._inputs(rows), output).drop(_FEATURES_COL)

    def _score(self, inputs: DataFrame, output: str) -> DataFrame:
        prediction = when(all_not_null(list(self.edges)), col(_PREDICTION_COL))
        return (
            self.trees.transform(inputs)
            .withColumn(output, prediction)
            .drop(_PREDICTION_COL)
        )

    def rmse_by_tree_count(self, examples: DataFrame) -> list[float]:
        """Compute the RMSE after each boosting iteration in a single pass over `examples`."""
        rows = self._inputs(examples).withColumn(_WEIGHT_COL, lit(1))
        return [
            math.sqrt(loss)
            for loss in self.trees.evaluateEachIteration(rows, "squared")
        ]

    def error_reduction(self, train_df: DataFrame) -> dict[str, float]:
        """Return the reduction in training MSE attributable to each feature.

        MLlib's feature importances ignore the shrinkage applied to later trees. This instead
        allocates each tree's actual error reduction to features in proportion to split gain.
        """
        baseline_mse = train_df.agg(var_pop(LABEL)).first()[0]
        losses = [
            baseline_mse,
            *(rmse**2 for rmse in self.rmse_by_tree_count(train_df)),
        ]
        by_feature = sum(
            max(before - after, 0) * tree.featureImportances.toArray()
            for (before, after), tree in zip(pairwise(losses), self.trees.trees)
        )
        return dict(zip(self.edges, by_feature.tolist()))

    def save(self, version: Version) -> None:
        """Save the trees and bin edges to `version`."""
        files.write_new(
            version.spark, version.path("bins.json"), json.dumps(self.edges).encode()
        )
        self.trees.save(version.path("trees"))

    @classmethod
    def load(cls, version: Version, features: Sequence[str]) -> BoostedModel:
        """Load a model written by `save`."""
        edges = json.loads(files.read_bytes(version.spark, version.path("bins.json")))
        return cls(GBTRegressionModel.load(version.path("trees")), edges)


def with_predictions(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a prediction column per model name. Successive tree models with equal edges bin once."""
    scored, edges = rows, None
    for name, model in models.items():
        if isinstance(model, BoostedModel):
            if model.edges != edges:
                scored = model._inputs(scored.drop(_FEATURES_COL))
                edges = model.edges
            scored = model._score(scored, name)
        else:
            scored = model.transform(scored, name)
    return scored.drop(_FEATURES_COL)


@dataclass(frozen=True)
class BoostedTrees:
    """Estimator for gradient-boosted trees. Results are independent of cluster size.

    Each level of each tree costs one pass over the examples, so the defaults favour a few shallow
    trees with a large step size and fine-grained bins.
    """

    n_trees: int = 12
    max_depth: int = 4
    step_size: float = 0.25
    max_bins: int = 64
    min_leaf_rows: int = 20
    seed: int = 42

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Model:
        """Fit the ensemble to the star ratings."""
        with short_lived_scratch(examples.sparkSession):
            return self.fit_binned(self.bin(examples, features))

    def bin(self, examples: DataFrame, features: Sequence[str]) -> BinnedExamples:
        """Bin features on quantiles of all examples, then aggregate examples with identical bins.

        Under squared loss, a group is equivalent to one row with its mean label and total weight.
        """
        edges = compute_quantile_edges(examples, features, self.max_bins)
        grouped = _with_bins(examples, edges).groupBy(*_bin_columns(edges))
        aggregated = grouped.agg(avg(LABEL).alias(LABEL), count("*").alias(_WEIGHT_COL))
        rows = materialize(aggregated, "binned")
        n_rows, n, max_abs = rows.agg(
            count("*"), F.sum(_WEIGHT_COL), F.max(F.abs(LABEL))
        ).first()
        return BinnedExamples(edges, rows, n_rows, n or 0, max_abs or 0.0)

    def fit_binned(self, examples: BinnedExamples) -> Model:
        """Fit the ensemble on the output of `bin`."""
        return self.fit_depths(examples, [self.max_depth])[0]

    def fit_depths(
        self, examples: BinnedExamples, depths: Sequence[int]
    ) -> list[Model]:
        """Fit like `fit_binned` for each `max_depth` in `depths`, sharing passes over the data."""
        if examples.n == 0:
            return [UntrainedModel() for _ in depths]
        if self.n_trees < 1 or min(depths) < 0 or not 0 < self.step_size <= 1:
            raise ValueError(
                f"no trees of depths {list(depths)} can be fitted with {self}"
            )
        # The first tree fits the labels; later trees fit the negative gradient (2 * residual).
        rates = [1.0] + [2 * self.step_size] * (self.n_trees - 1)
        ensembles = boost(
            examples.rows.select(*_bin_columns(examples.edges), LABEL, _WEIGHT_COL),
            examples.n_rows,
            n_bins=max(map(len, examples.edges.values())) + 2,
            bound=examples.n * examples.largest_label,
            depths=depths,
            rates=rates,
            min_weight=min(self.min_leaf_rows / examples.n, 0.25) * examples.n,
        )
        params = {
            "featuresCol": _FEATURES_COL,
            "labelCol": LABEL,
            "weightCol": _WEIGHT_COL,
            "predictionCol": _PREDICTION_COL,
            "lossType": "squared",
            "maxIter": self.n_trees,
            "stepSize": float(self.step_size),
            "maxBins": self.max_bins,
            "seed": self.seed,
        }
        spark = examples.rows.sparkSession
        edges = examples.edges
        models = (
            to_mllib_model(
                spark, trees, rates, len(edges), {**params, "maxDepth": depth}
            )
            for depth, trees in zip(depths, ensembles)
        )
        return [BoostedModel(model, edges) for model in models]
