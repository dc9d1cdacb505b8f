"""Tests comparing histogram-based tree training with MLlib."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from starcast.models import histograms
from starcast.models.boosted import BoostedTrees
from tests.test_models import FEATURES, create_examples_df


def test_fit_depths_shares_data_passes_and_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(histograms, "_MAX_LINEAGE", 3)
    monkeypatch.setattr(histograms, "_MIN_ROWS_PER_TASK", 100)
    examples = create_examples_df(spark)
    estimator = BoostedTrees(n_trees=5)
    binned = estimator.bin(examples, FEATURES)
    passes, original_added = [], histograms._added
    monkeypatch.setattr(
        histograms,
        "_added",
        lambda partials: passes.append(1) or original_added(partials),
    )
    models = estimator.fit_depths(binned, (1, 3))
    assert len(passes) == 5 * 3
    for depth, model in zip((1, 3), models):
        params = {
            "maxIter": 5,
            "maxDepth": depth,
            "stepSize": 0.25,
            "minInstancesPerNode": 20,
        }
        mllib_estimator = GBTRegressor(
            featuresCol="_features", labelCol="stars", maxBins=64, **params
        )
        inputs = model._inputs(examples)
        mllib_model = mllib_estimator.fit(inputs)
        assert np.allclose(
            model.transform(examples).select("prediction").collect(),
            mllib_model.transform(inputs).select("prediction").collect(),
            rtol=1e-9,
        )
        importances = model.trees.featureImportances.toArray()
        assert importances == pytest.approx(mllib_model.featureImportances.toArray())
