"""Tests for the dense network, linear regression and boosted trees against NumPy on small arrays."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from starcast.errors import StarcastError
from starcast.jobs import matrices
from starcast.models import dense
from starcast.models.boosted import BoostedTrees
from starcast.models.dense import (
    DenseModel,
    DenseRegressor,
    load_state,
    train_full_batch,
)
from starcast.models.linear import LeastSquares
from starcast.models.network import Network
from starcast.operators.frames import create_small_df
from starcast.plans.matrices import (
    dense_full_batch_training,
    matrix_tables,
    build_sine_network,
)
from starcast.plans.matrices_sql import MATRIX_EXAMPLES
from starcast.session import settings
from starcast.sources.matrix import MATRIX_COLUMNS
from starcast.storage.versions import VersionedFolder
from tests.support import SimulatedStop, compute_rmse, collect_rows, run_sql, stop

FEATURES = ("a", "b", "c")
X = np.random.default_rng(0).uniform(size=(300, 3))
Y = 1 + 3 * X[:, 0] - X[:, 1] ** 2


def create_examples_df(spark, x=X, y=Y):
    rows = [
        (i, *row, stars) for i, (row, stars) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    return create_small_df(
        spark, rows, "file_pos bigint, a double, b double, c double, stars double"
    )


def run_reference_adam(network, batches):
    """Run standard Adam locally and return the final parameters and the loss before each step."""
    parameters = network.parameters
    m = 0
    v = 0
    losses = []
    for t, (x, y) in enumerate(batches, 1):
        loss, gradient = Network(network.sizes, parameters).loss_and_gradient(x, y)
        losses.append(loss / len(y))
        m = 0.9 * m + 0.1 * gradient / len(y)
        v = 0.999 * v + 0.001 * (gradient / len(y)) ** 2
        parameters = parameters - 0.001 * (m / (1 - 0.9**t)) / (
            np.sqrt(v / (1 - 0.999**t)) + 1e-7
        )
    return parameters, losses


def exact_least_squares(design, y):
    """Return the unique least-squares solution using Gauss-Jordan elimination over rationals."""
    augmented = np.vectorize(Fraction)(np.column_stack([design, y]))
    system = augmented[:, :-1].T @ augmented
    for i in range(len(system)):
        pivot = system[i] / system[i, i]
        system -= np.outer(system[:, i], pivot)
        system[i] = pivot
    return system[:, -1].astype(float)


def test_gradient_matches_finite_differences():
    network = build_sine_network((3, 5, 4, 1))

    def compute_loss(delta):
        return np.sum(
            (Network(network.sizes, network.parameters + delta).predict(X) - Y) ** 2
        )

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-7
        for step in 1e-7 * np.eye(network.parameters.size)
    ]
    assert network.loss_and_gradient(X, Y)[1] == pytest.approx(
        expected, rel=1e-5, abs=1e-5
    )


def test_mismatched_layer_shapes_are_rejected():
    with pytest.raises(ValueError):
        Network.from_layers(
            [(np.ones((3, 4)), np.ones(4)), (np.ones((5, 1)), np.ones(1))]
        )


def test_dense_model_applies_weights_and_propagates_nulls(spark):
    network = Network.from_layers([([[1, -1], [2, 0]], [0, 1]), ([[10], [1]], [0.5])])
    df = create_small_df(
        spark, [(3.0, 1.0), (-3.0, 1.0), (None, 1.0)], "a double, b double"
    )
    scored_df = DenseModel(network, ("a", "b")).transform(df)
    assert [row["prediction"] for row in scored_df.collect()] == [50.5, 4.5, None]


def test_single_shard_training_matches_mini_batch_adam(spark):
    regressor = DenseRegressor((6, 4), batch_size=8, first_shards=1)
    examples_df = create_examples_df(spark)
    _, initial_state = regressor.start(examples_df, FEATURES)
    shuffled_df = examples_df.orderBy(xxhash64(lit(regressor.seed), lit(0), "file_pos"))
    batches = np.split(
        np.array([row["file_pos"] for row in shuffled_df.collect()]),
        range(8, len(X), 8),
    )
    expected, _ = run_reference_adam(
        initial_state.network, [(X[batch], Y[batch]) for batch in batches]
    )
    assert regressor.fit(examples_df, FEATURES).network.parameters == pytest.approx(
        expected
    )


def test_training_depends_on_seed_but_not_on_partitioning(spark):
    def fit_parameters(n_partitions, seed):
        regressor = DenseRegressor((6, 4), batch_size=8, steps_per_average=3, seed=seed)
        examples_df = create_examples_df(spark).repartition(n_partitions)
        return regressor.fit(examples_df, FEATURES).network.parameters

    baseline = fit_parameters(1, seed=1)
    assert np.array_equal(baseline, fit_parameters(7, seed=1))
    assert not np.allclose(baseline, fit_parameters(1, seed=2))


def test_epoch_processes_each_example_once_even_if_all_are_duplicates(spark):
    regressor = DenseRegressor((4,), batch_size=5, steps_per_average=2, first_shards=15)
    examples_df = create_examples_df(spark, np.ones_like(X), np.ones_like(Y))
    n, state = regressor.start(examples_df, FEATURES)
    state = regressor.train_epoch(state, examples_df, FEATURES, n)
    assert state.examples_seen == 300
    assert state.steps <= 6, "the copies must be spread over the shards"


def test_partitioning_by_averaging_period_does_not_change_weights(spark, monkeypatch):
    regressor = DenseRegressor(
        (4,), batch_size=5, steps_per_average=5, first_shards=1, max_shards=3
    )
    assert regressor.schedule(len(X)) == [1, 3, 3, 3, 3]
    n, initial_state = regressor.start(create_examples_df(spark), FEATURES)
    partitioned_state = regressor.train_epoch(
        initial_state, create_examples_df(spark), FEATURES, n
    )
    monkeypatch.setattr(dense, "MAX_SCANNING_PERIODS", 5)
    full_scan_state = regressor.train_epoch(
        initial_state, create_examples_df(spark), FEATURES, n
    )
    assert partitioned_state.examples_seen == n
    assert np.array_equal(
        partitioned_state.network.parameters, full_scan_state.network.parameters
    )


def test_more_examples_only_extend_shard_schedule():
    small, large = (DenseRegressor().schedule(n) for n in (10**6, 10**11))
    assert small == large[: len(small)]
    assert max(large) == DenseRegressor().max_shards


def test_one_epoch_learns_from_feature_with_range_compressed_by_outlier(spark):
    """Both `a` and `c` have a narrow range. Only `a` is predictive, so tolerate an outlier in `c`."""
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(10_000, 3))
    y = 1 + 3 * x[:, 0] + x[:, 1] + rng.normal(scale=0.8, size=len(x))
    x *= [0.001, 1, 1e-6]
    network = DenseRegressor().fit(create_examples_df(spark, x, y), FEATURES).network
    assert compute_rmse(network.predict(x), y) < 1.05 * 0.8
    assert 0 < network.predict(np.array([[0.0005, 0.5, 1.0]]))[0] < 6


@pytest.mark.parametrize(
    "regressor", [DenseRegressor(), BoostedTrees(n_trees=2), LeastSquares()]
)
@pytest.mark.parametrize("copies", [1, 50])
def test_regressor_fits_single_distinct_example(spark, regressor, copies):
    examples_df = create_examples_df(
        spark, np.full((copies, 3), 0.3), np.full(copies, 4.0)
    )
    scored_df = regressor.fit(examples_df, FEATURES).transform(examples_df)
    assert scored_df.first()["prediction"] == pytest.approx(4, abs=0.1)


def test_boosted_trees_do_not_depend_on_partitioning(spark):
    """Use more than 10,000 rows, the size above which MLlib samples to choose its split points."""
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(40_000, 3))
    examples_df = create_examples_df(
        spark, x, np.round(1 + 3 * x[:, 0] + x[:, 1] * rng.normal(size=len(x)))
    )

    def fit_and_predict(n_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            model = BoostedTrees(n_trees=4).fit(
                examples_df.repartition(n_partitions), FEATURES
            )
        return model.transform(examples_df).toPandas()["prediction"].to_numpy()

    assert np.allclose(fit_and_predict(2), fit_and_predict(19), rtol=0, atol=1e-12)


def test_merging_duplicate_examples_preserves_sample_weights(spark):
    x = np.repeat([[0.0, 0, 0], [0.5, 0, 0], [1, 0, 0]], [300, 100, 100], axis=0)
    y = np.repeat([1.0, 3, 3, 5], [150, 150, 100, 100])
    examples_df = create_examples_df(spark, x, y)
    stump = BoostedTrees(n_trees=1, max_depth=1).fit(examples_df, FEATURES)
    predictions = dict(stump.transform(examples_df).select("a", "prediction").collect())
    assert predictions == {0.0: 2.25, 0.5: 2.25, 1.0: 5.0}


def test_full_batch_steps_do_not_depend_on_partitioning(spark):
    initial_network = build_sine_network((3, 5, 4, 1))
    network, _ = train_full_batch(
        initial_network, create_examples_df(spark).repartition(5), FEATURES, steps=3
    )
    assert network.parameters == pytest.approx(
        run_reference_adam(initial_network, [(X, Y)] * 3)[0], rel=1e-9
    )


def test_full_batch_query_losses_match_reference_adam(spark, odd_dir):
    train = run_sql(odd_dir, MATRIX_EXAMPLES).df().query("dataset == 'train'")
    batch = train[list(MATRIX_COLUMNS)].to_numpy(), train["stars"].to_numpy()
    _, losses = run_reference_adam(build_sine_network(), [batch] * 11)
    expected = [
        (i, len(train), pytest.approx(loss, rel=1e-9)) for i, loss in enumerate(losses)
    ]
    assert sorted(collect_rows(dense_full_batch_training(spark, odd_dir))) == expected


def test_resuming_after_mid_epoch_failure_produces_same_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    examples = matrices.MatrixExamples.read(spark, matrix_tables(odd_dir))
    regressor = DenseRegressor((8,), epochs=2)
    baseline_dir = str(tmp_path / "straight")
    resumed_dir = str(tmp_path / "stopped")
    expected = collect_rows(matrices.train_resumably(examples, baseline_dir, regressor))

    matrices.train_resumably(examples, resumed_dir, replace(regressor, epochs=1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(matrices.MatrixExamples, "test_rmse", stop)
        matrices.train_resumably(examples, resumed_dir, regressor)
    assert (
        collect_rows(matrices.train_resumably(examples, resumed_dir, regressor))
        == expected
    )
    baseline, resumed = (
        load_state(VersionedFolder(spark, folder).current())
        for folder in (baseline_dir, resumed_dir)
    )
    assert np.array_equal(baseline.network.parameters, resumed.network.parameters)

    with pytest.raises(StarcastError, match="another run"):
        matrices.train_resumably(examples, resumed_dir, replace(regressor, seed=1))
    relabelled = replace(
        examples, train=examples.train.withColumn("stars", 6 - col("stars"))
    )
    with pytest.raises(StarcastError, match="another run"):
        matrices.train_resumably(relabelled, resumed_dir, regressor)


@pytest.mark.parametrize(
    "x",
    [
        pytest.param(X, id="independent"),
        pytest.param(X * [1, 1e-8, 1], id="squeezed"),
        pytest.param(X * [1, 0, 0] + [0, 0.3, 0], id="constant"),
        pytest.param(X @ [[1, 0, 1], [0, 1, -2], [0, 0, 0]] + 0.5, id="collinear"),
        pytest.param(X[:2], id="too few rows"),
    ],
)
def test_linear_fit_is_minimum_norm_least_squares_solution(spark, x):
    y = Y[: len(x)]
    model = LeastSquares().fit(create_examples_df(spark, x, y), FEATURES)
    design = np.column_stack([np.ones(len(x)), x])
    is_full_rank = np.linalg.matrix_rank(design) == design.shape[1]
    expected = (
        exact_least_squares(design, y)
        if is_full_rank
        else np.linalg.lstsq(design, y)[0]
    )
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        expected, rel=1e-6, abs=1e-9
    )


def test_linear_fit_minimizes_rmse_when_outlier_compresses_two_feature_ranges(spark):
    x = np.vstack([X[:-1] * [1e-7, 1e-7, 1], [1, 1, 0.5]])
    design = np.column_stack([np.ones(len(x)), x])
    examples_df = create_examples_df(spark, x).repartition(70)
    scored = LeastSquares().fit(examples_df, FEATURES).transform(examples_df).toPandas()
    min_rmse = compute_rmse(design @ exact_least_squares(design, Y), Y)
    assert compute_rmse(scored["prediction"], scored["stars"]) == pytest.approx(
        min_rmse, rel=1e-6
    )


def test_per_feature_error_reductions_sum_to_ensemble_total(spark):
    examples_df = create_examples_df(spark)
    model = BoostedTrees(n_trees=4, max_depth=3, min_leaf_rows=5).fit(
        examples_df, FEATURES
    )
    scored = model.transform(examples_df).toPandas()
    residual_mse = np.mean((scored["prediction"] - scored["stars"]) ** 2)
    reduction = model.error_reduction(examples_df)
    assert sum(reduction.values()) == pytest.approx(Y.var() - residual_mse)
    assert reduction["a"] > reduction["b"] > 10 * reduction["c"]
