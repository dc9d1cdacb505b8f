"""Tests for the shuffle volume of a dense network training epoch."""

import pytest

from starcast.models import dense
from starcast.models.dense import DenseRegressor
from tests.support import run_with_stage_metrics, count_shuffle_read_rows
from tests.test_models import FEATURES, create_examples_df


def test_growing_schedule_shuffles_examples_once_and_is_invariant_to_task_count(
    spark, monkeypatch
):
    regressor = DenseRegressor((4,), batch_size=2, steps_per_average=2, first_shards=1)
    examples, states = create_examples_df(spark), []
    n, initial_state = regressor.start(examples, FEATURES)
    assert regressor.schedule(n) == [1, 4, 16, 64]

    def train():
        states.append(regressor.train_epoch(initial_state, examples, FEATURES, n))

    assert count_shuffle_read_rows(run_with_stage_metrics(spark, train)) == n
    monkeypatch.setattr(dense, "_MIN_TASKS", 2)
    train()
    baseline_state, shared_task_state = states
    assert (shared_task_state.examples_seen, shared_task_state.steps) == (
        n,
        baseline_state.steps,
    )
    assert shared_task_state.network.parameters == pytest.approx(
        baseline_state.network.parameters, rel=1e-9
    )
