"""Tests for the outputs of model comparison and tuning jobs, and for label leakage."""

import pytest
from pyspark.sql.functions import col, count

from starcast.functions.metrics import rmse
from starcast.jobs import experiments, matrices
from starcast.models.boosted import BoostedTrees
from starcast.models.dense import DenseModel, DenseRegressor
from starcast.models.predictor import Predictor
from starcast.plans.matrices import matrix_tables
from starcast.plans.predictions import build_training_set
from starcast.sources.matrix import MATRIX_COLUMNS
from starcast.sources.site import Site
from tests.support import assert_same_rows, compute_rmse, collect_rows


@pytest.fixture(scope="module")
def site(spark, odd_dir):
    return Site(spark, odd_dir)


@pytest.fixture(scope="module")
def training(site):
    return build_training_set(site)


def test_cross_validation_assigns_each_pair_to_one_fold_and_refits_best_model(
    spark, training, tmp_path
):
    trees = BoostedTrees(n_trees=2)
    version = experiments.cross_validate_depth(
        training, str(tmp_path), (1, 2), trees=trees
    )
    held_out = version.read("held_out").toPandas()
    assert held_out.groupby(["user_id", "business_id"])["fold"].nunique().max() == 1
    for depth, n, reported_rmse, is_best in version.read("report").collect():
        rows = held_out[held_out["max_depth"] == depth]
        assert (
            rows["file_pos"].is_unique and n == len(rows) == training.examples.count()
        )
        assert reported_rmse == pytest.approx(
            compute_rmse(rows["prediction"], rows["stars"])
        )
        assert is_best == (
            depth == Predictor.load(spark, str(tmp_path)).model.trees.getMaxDepth()
        )


def test_model_comparison_rmse_matches_saved_predictions(site, training, tmp_path):
    version = experiments.compare_models(training, site.ratings("val"), str(tmp_path))
    for model, n, reported_rmse, _ in version.read("ranking").collect():
        assert version.read(model).agg(count("*"), rmse()).first() == (
            n,
            pytest.approx(reported_rmse),
        )


def test_validation_labels_do_not_leak_into_blend(site, training):
    pairs_df = site.ratings("val")
    inverted_df = pairs_df.withColumn("stars", 6 - col("stars"))
    assert_same_rows(
        *(
            collect_rows(experiments.blend_predictions(training, df))
            for df in (pairs_df, inverted_df)
        )
    )


def test_hyperparameter_search_saves_best_network(spark, odd_dir, tmp_path):
    examples = matrices.MatrixExamples.read(spark, matrix_tables(odd_dir))
    variants = [DenseRegressor((4,), learning_rate) for learning_rate in (10.0, 0.001)]
    version = matrices.search_hyperparameters(examples, str(tmp_path), variants)
    best_row = version.read("ranking").where("rank_no = 1").first()
    saved_model = DenseModel.load(version, MATRIX_COLUMNS)
    assert best_row["learning_rate"] == "0.001"
    assert examples.test_rmse(saved_model) == pytest.approx(best_row["rmse"])
