"""A dense neural network regressor with distributed training, which MLlib does not provide.

Training uses local SGD with model averaging (Zinkevich et al., 2010; McMahan et al., 2017). Each
epoch hash-partitions the examples into averaging periods, and each period into shards of bounded
size. Within a period, every shard starts from the same state and runs Adam on its own rows; the
states are then averaged. Only that average, whose size depends on the layers alone, is collected
to the driver. Tasks are deterministic, so failed tasks are safe to retry.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, greatest, lit, pmod, xxhash64

from starcast.models.base import LABEL, Model, UntrainedModel
from starcast.models.network import Network, TrainingState
from starcast.operators.vectors import to_matrix, sum_over_partitions
from starcast.storage import files
from starcast.storage.scratch import materialize, short_lived_scratch
from starcast.storage.versions import Version

# Each of the few ramp-up periods scans all examples, as do up to this many periods at `max_shards`.
# Above this limit, the latter are materialized with one partition directory per period.
MAX_SCANNING_PERIODS = 3

# With more shards than _MIN_TASKS, each task trains several and sums their states locally.
_MIN_TASKS = 64
_MAX_SHARDS_PER_TASK = 16


def _split_into_chunks(block: np.ndarray, rows: int = 256) -> list[np.ndarray]:
    """Split a block into chunks whose activations fit in the CPU cache."""
    return np.split(block, range(rows, len(block), rows))


def _save_arrays(version: Version, name: str, **arrays: np.typing.ArrayLike) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    files.write_new(version.spark, version.path(name), buffer.getvalue())


def _load_arrays(version: Version, name: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(io.BytesIO(files.read_bytes(version.spark, version.path(name))))
    )


def save_network(version: Version, network: Network) -> None:
    """Save a network's layer sizes and parameters to `version`."""
    _save_arrays(
        version, "network.npz", sizes=network.sizes, parameters=network.parameters
    )


def load_network(version: Version) -> Network:
    """Load a network written by `save_network`."""
    saved = _load_arrays(version, "network.npz")
    return Network(tuple(saved["sizes"].tolist()), saved["parameters"])


def save_state(version: Version, state: TrainingState) -> None:
    """Save the network and the full optimiser state to `version`."""
    save_network(version, state.network)
    counts = [state.steps, state.examples_seen]
    _save_arrays(
        version, "adam.npz", moments=[state.momentum, state.variance], counts=counts
    )


def load_state(version: Version) -> TrainingState:
    """Load a training state written by `save_state`."""
    saved = _load_arrays(version, "adam.npz")
    return TrainingState(
        load_network(version), *saved["moments"], *saved["counts"].tolist()
    )


@dataclass(frozen=True)
class DenseModel:
    """A fitted network and its input feature columns."""

    kind: ClassVar[str] = "dense_network"

    network: Network
    features: tuple[str, ...]

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column, computed on Arrow batches; null if any feature is null."""
        network = self.network

        @arrow_udf("double")
        def forward(*columns: pa.Array) -> pa.Array:
            x = to_matrix(columns)
            outputs = np.concatenate(
                [network.predict(chunk) for chunk in _split_into_chunks(x)]
            )
            return pa.array(outputs, mask=np.isnan(x).any(axis=1))

        return rows.withColumn(output, forward(*self.features))

    def save(self, version: Version) -> None:
        """Save the network to `version`."""
        save_network(version, self.network)

    @classmethod
    def load(cls, version: Version, features: Sequence[str]) -> DenseModel:
        """Load a model written by `save`."""
        return cls(load_network(version), tuple(features))


@dataclass(frozen=True)
class DenseRegressor:
    """Estimator for a dense network. Results are independent of cluster size.

    Each shard runs about `steps_per_average` steps of `batch_size` examples. An epoch starts with
    `first_shards` shards, and the count quadruples each period, up to `max_shards`. The number of
    examples only determines the length of this schedule.
    """

    hidden_layers: tuple[int, ...] = (128, 64, 32)
    learning_rate: float = 0.001
    epochs: int = 1
    batch_size: int = 16
    steps_per_average: int = 1024
    first_shards: int = 4
    max_shards: int = 8192
    seed: int = 42

    def parameter_count(self, n_features: int) -> int:
        """Return the total number of weights and biases."""
        return sum((inputs + 1) * units for inputs, units in self._shapes(n_features))

    def _shapes(self, n_features: int) -> list[tuple[int, int]]:
        return list(pairwise((n_features, *self.hidden_layers, 1)))

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Model:
        """Train for `epochs` passes with Adam on the mean squared error."""
        n, state = self.start(examples, features)
        if state is None:
            return UntrainedModel()
        for _ in range(self.epochs):
            state = self.train_epoch(state, examples, features, n)
        return DenseModel(state.network, tuple(features))

    def start(
        self, examples: DataFrame, features: Sequence[str]
    ) -> tuple[int, TrainingState | None]:
        """Return the example count and the initial training state (None for empty input).

        Weights use He initialisation (He et al., 2015). Data-dependent adjustments save thousands
        of Adam steps: biases centre the first layer's pre-activations and shift the output by the
        mean label, and predictive features with low variance start with larger weights.
        """
        n, means, gains = _compute_feature_stats(examples, features)
        if n == 0:
            return 0, None
        rng = np.random.default_rng(self.seed)
        shapes = self._shapes(len(features))
        weights = [
            rng.uniform(-1, 1, shape) * math.sqrt(6 / shape[0]) for shape in shapes
        ]
        weights[0] *= gains[:, None]
        biases = [np.zeros(units) for _, units in shapes]
        biases[0] -= means[:-1] @ weights[0]
        biases[-1] += means[-1]
        return n, TrainingState.start(Network.from_layers(list(zip(weights, biases))))

    def schedule(self, n: int) -> list[int]:
        """Return the number of shards in each period of an epoch over `n` examples."""
        shard_counts, n_shards = [], self.first_shards
        while n > 0:
            shard_counts.append(n_shards)
            n -= n_shards * self.batch_size * self.steps_per_average
            n_shards = min(4 * n_shards, self.max_shards)
        return shard_counts

    def train_epoch(
        self, state: TrainingState, examples: DataFrame, features: Sequence[str], n: int
    ) -> TrainingState:
        """Train one epoch over the `n` examples, in an order determined by the seed and `state`."""
        shard_counts = self.schedule(n)
        row_hash = xxhash64(lit(self.seed), lit(state.examples_seen), "file_pos")
        position = pmod("draw", lit(n))
        shard_offset = position / (self.batch_size * self.steps_per_average)
        ramp_up = [count for count in shard_counts if count < self.max_shards]
        past_boundaries = (
            (shard_offset >= end).cast("int") for end in accumulate(ramp_up)
        )
        period = sum(
            past_boundaries,
            floor(greatest(shard_offset - sum(ramp_up), lit(0)) / self.max_shards),
        )
        assigned_df = examples.select(
            *features, LABEL, row_hash.alias("draw")
        ).withColumn("period", period)
        with short_lived_scratch(examples.sparkSession):
            post_ramp_df = assigned_df.filter(col("period") >= len(ramp_up))
            if len(shard_counts) - len(ramp_up) > MAX_SCANNING_PERIODS:
                post_ramp_df = materialize(
                    post_ramp_df.repartitionByRange("period", "draw"), "epoch", "period"
                )
            for period_id, n_shards in enumerate(shard_counts):
                source_df = assigned_df if period_id < len(ramp_up) else post_ramp_df
                shard_id = (position % n_shards).cast("int")
                n_tasks = max(
                    min(n_shards, _MIN_TASKS),
                    math.ceil(n_shards / _MAX_SHARDS_PER_TASK),
                )
                rows = (
                    source_df.filter(col("period") == period_id)
                    .repartitionById(n_tasks, shard_id % n_tasks)
                    .sortWithinPartitions("draw")
                    .select(*features, LABEL, shard_id)
                )
                state = _train_and_average_shards(
                    state, rows, n_tasks, self.batch_size, self.learning_rate
                )
        return state


def _compute_feature_stats(
    examples: DataFrame, features: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the example count, the feature and label means, and each feature's initial gain.

    The gain is 1 unless the feature is significantly correlated with the label, in which case it
    scales the feature up to roughly the spread of a uniform [0, 1] variable. Means and gains are
    rounded so that Spark's nondeterministic summation order does not affect the weights.
    """
    columns = [*features, LABEL]
    sum_exprs = (
        f"sum({term})" for c in columns for term in (c, f"{c} * {c}", f"{c} * {LABEL}")
    )
    n, *totals = examples.selectExpr("count(*)", *sum_exprs).first()
    if n == 0:
        return 0, np.zeros(len(columns)), np.ones(len(features))
    means, squares, products = np.reshape(totals, (-1, 3)).T / n
    variances = squares - means**2
    covariances = products - means * means[-1]
    has_variance = variances > 1e-12 * squares
    min_r2 = 0.01 + 25 / n
    predictive = (
        has_variance
        & has_variance[-1]
        & (covariances**2 > min_r2 * variances * variances[-1])
    )
    gains = np.ones(len(columns))
    gains[predictive] = np.exp2(
        np.floor(np.log2(0.25 / np.sqrt(variances[predictive])))
    ).clip(min=1)
    return n, np.round(means * gains, 6) / gains, gains[:-1]


def _train_and_average_shards(
    state: TrainingState,
    rows: DataFrame,
    n_tasks: int,
    batch_size: int,
    learning_rate: float,
) -> TrainingState:
    """Train a copy of the state on each shard, then average the copies weighted by row count.

    The last column of `rows` is the shard id.
    """

    def train_shard(shard: np.ndarray) -> np.ndarray:
        replica = state
        for start in range(0, len(shard), batch_size):
            batch = shard[start : start + batch_size]
            _, gradient = replica.network.loss_and_gradient(batch[:, :-1], batch[:, -1])
            replica = replica.step(gradient, len(batch), learning_rate)
        parts = [
            [1, replica.steps],
            replica.network.parameters,
            replica.momentum,
            replica.variance,
        ]
        return len(shard) * np.concatenate(parts)

    def train_partition(blocks: Iterator[np.ndarray]) -> np.ndarray:
        matrix = np.concatenate([np.empty((0, state.network.sizes[0] + 2)), *blocks])
        shards = (
            matrix[matrix[:, -1] == shard_id, :-1]
            for shard_id in np.unique(matrix[:, -1])
        )
        return sum(
            map(train_shard, shards), np.zeros(2 + 3 * state.network.parameters.size)
        )

    total = sum_over_partitions(rows, train_partition, n_tasks)
    n = int(total[0])
    if n == 0:
        return state
    parameters, momentum, variance = np.split(total[2:] / n, 3)
    network = Network(state.network.sizes, parameters)
    return TrainingState(
        network, momentum, variance, round(total[1] / n), state.examples_seen + n
    )


def train_full_batch(
    network: Network,
    examples: DataFrame,
    features: Sequence[str],
    steps: int,
    learning_rate: float = 0.001,
) -> tuple[Network, list[tuple[int, int, float | None]]]:
    """Run full-batch Adam, with one pass over the examples per step and no shuffle.

    Returns the final network and a history of `(step, example count, MSE)` starting at step 0.
    """
    rows = examples.select(*features, LABEL)
    if rows.isEmpty():
        return network, [(step, 0, None) for step in range(steps + 1)]
    n_partitions = rows.rdd.getNumPartitions()
    state, history = TrainingState.start(network), []
    for step in range(steps + 1):
        n, loss, gradient = _loss_and_gradient(state.network, rows, n_partitions)
        history.append((step, n, loss / n))
        if step < steps:
            state = state.step(gradient, n, learning_rate)
    return state.network, history


def _loss_and_gradient(
    network: Network, rows: DataFrame, n_partitions: int
) -> tuple[int, float, np.ndarray]:
    def aggregate_partition(blocks: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros(2 + network.parameters.size)
        for chunk in chain.from_iterable(map(_split_into_chunks, blocks)):
            loss, gradient = network.loss_and_gradient(chunk[:, :-1], chunk[:, -1])
            total += np.concatenate([[len(chunk), loss], gradient])
        return total

    total = sum_over_partitions(rows, aggregate_partition, n_partitions)
    return int(total[0]), float(total[1]), total[2:]
