"""Queries on feature matrices without join keys, and on the dense network trained on them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starcast.concurrency import map_concurrently, run_concurrently
from starcast.jobs import matrices
from starcast.jobs.matrices import MatrixExamples, MatrixFiles
from starcast.models.dense import (
    DenseModel,
    DenseRegressor,
    save_network,
    train_full_batch,
)
from starcast.models.network import Network
from starcast.operators.frames import create_small_df, union_with_label
from starcast.sources.matrix import (
    MATRIX_COLUMNS,
    align_labels,
    read_labels,
    read_matrix,
)
from starcast.sources.tables import table_path
from starcast.storage.scratch import leaves_only_its_result, materialize, scratch_path
from starcast.storage.versions import VersionedFolder

_DATASETS = ("train", "test")


def matrix_tables(data_dir: str) -> MatrixFiles:
    """Return the paths of the four tables in `data_dir` used as matrix and label files."""
    table_names = ("matrix_train", "matrix_labels", "matrix_test", "val_ratings")
    return MatrixFiles(*(table_path(data_dir, name) for name in table_names))


def build_sine_network(layer_sizes: Sequence[int] = (10, 128, 64, 32, 1)) -> Network:
    """Build a network with deterministic sine weights, so other tools can reproduce its results."""
    layers = []
    for layer, (n_inputs, n_units) in enumerate(pairwise(layer_sizes), start=1):
        i, j = np.ogrid[:n_inputs, :n_units]
        bias = 3.0 if layer == len(layer_sizes) - 1 else 0.1
        weights = np.sin(layer + 3 * i + 7 * j + i * j) / np.sqrt(n_inputs)
        layers.append((weights, np.full(n_units, bias)))
    return Network.from_layers(layers)


def load_feature_matrix(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each train and test matrix line into ten features, a row number and a validity flag."""
    files = matrix_tables(data_dir)
    parsed_dfs = map_concurrently(
        spark, lambda dataset: files.matrix(spark, dataset, strict), _DATASETS
    )
    return union_with_label("dataset", dict(zip(_DATASETS, parsed_dfs))).drop(
        "file_pos", "bad_line"
    )


def align_matrix_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join matrix rows to labels by row number and report each pair's validation status."""
    files = matrix_tables(data_dir)
    aligned_dfs = map_concurrently(
        spark, lambda dataset: files.aligned(spark, dataset, strict), _DATASETS
    )
    combined_df = union_with_label("dataset", dict(zip(_DATASETS, aligned_dfs)))
    return combined_df.select(
        "dataset", "row_no", "matrix_pos", "label_pos", "label", "status"
    )


def export_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten features and labels as text without keys, then reload and join by position."""
    output = matrices.export_matrices(spark, data_dir, scratch_path(spark, "matrices"))

    def read_exported(dataset: str) -> DataFrame:
        matrix_df, labels_df = run_concurrently(
            spark,
            lambda: read_matrix(spark, output.path(f"{dataset}_matrix")),
            lambda: read_labels(spark, output.path(f"{dataset}_labels")),
        )
        return align_labels(matrix_df, labels_df).select(
            "row_no", *MATRIX_COLUMNS, "label"
        )

    datasets = ("train", "val")
    return union_with_label(
        "dataset", dict(zip(datasets, map_concurrently(spark, read_exported, datasets)))
    )


@leaves_only_its_result
def matrix_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network on the matrix for one epoch and compare test error to a mean baseline."""
    output_path = scratch_path(spark, "matrix-network")
    return matrices.train_and_evaluate(
        spark, matrix_tables(data_dir), output_path
    ).read("report")


@leaves_only_its_result
def dense_train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an uninterrupted three-epoch training run with one resumed after the first epoch."""
    examples = MatrixExamples.read(spark, matrix_tables(data_dir))

    def train(stop_epochs: Sequence[int]) -> DataFrame:
        checkpoint_dir = scratch_path(spark, "epochs")
        for epochs in stop_epochs:
            history_df = matrices.train_resumably(
                examples, checkpoint_dir, DenseRegressor(epochs=epochs)
            )
        return history_df

    uninterrupted_df, resumed_df = map_concurrently(spark, train, [(3,), (1, 3)])
    return union_with_label(
        "run_name", {"straight": uninterrupted_df, "resumed": resumed_df}
    )


@leaves_only_its_result
def dense_variant_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank networks in a grid search over three or four hidden layers and two learning rates."""
    candidates = [
        DenseRegressor(hidden_layers, learning_rate)
        for hidden_layers in [(128, 64, 32), (128, 64, 32, 16)]
        for learning_rate in [0.001, 0.01]
    ]
    examples = MatrixExamples.read(spark, matrix_tables(data_dir))
    output_path = scratch_path(spark, "best-network")
    return matrices.search_hyperparameters(examples, output_path, candidates).read(
        "ranking"
    )


def dense_forward_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid test matrix rows with the weights from `build_sine_network`."""
    valid_df = matrix_tables(data_dir).matrix(spark, "test").filter("valid")
    model = DenseModel(build_sine_network(), MATRIX_COLUMNS)
    return model.transform(valid_df).select("row_no", "prediction")


@leaves_only_its_result
def dense_full_batch_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten full-batch Adam steps from `build_sine_network` and return the loss after each."""
    aligned_df = matrix_tables(data_dir).aligned(spark, "train")
    examples_df = materialize(matrices.get_valid_examples(aligned_df), "examples")
    network, losses = train_full_batch(
        build_sine_network(), examples_df, MATRIX_COLUMNS, steps=10
    )
    with VersionedFolder(spark, scratch_path(spark, "network")).publish() as version:
        save_network(version, network)
    return create_small_df(spark, losses, "step int, n bigint, mse double")
