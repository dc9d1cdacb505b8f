"""NumPy forward pass, backpropagation and Adam for a dense network. Distributed by `models.dense`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Adam decay rates (Kingma and Ba, 2015), and an epsilon to avoid division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

Layer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Network:
    """Dense network with ReLU hidden layers and one linear output. `sizes[0]` is the input size."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[Layer]) -> Network:
        """Build a network from (weights, biases) pairs, with weights of shape (inputs, units)."""
        sizes = (len(layers[0][0]), *(len(biases) for _, biases in layers))
        if sizes[-1] != 1 or [np.shape(weights) for weights, _ in layers] != list(
            pairwise(sizes)
        ):
            raise ValueError(
                "each layer must take the units of the one before; the last has one"
            )
        flattened = [np.ravel(param) for layer in layers for param in layer]
        return cls(sizes, np.concatenate(flattened, dtype=float))

    def layers(self) -> list[Layer]:
        """Return each layer's weights and biases as views of `parameters`."""
        layers, offset = [], 0
        for n_in, n_out in pairwise(self.sizes):
            block = self.parameters[offset : offset + (n_in + 1) * n_out].reshape(
                -1, n_out
            )
            layers.append((block[:-1], block[-1]))
            offset += block.size
        return layers

    def _activations(self, x: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, (output_weights, output_bias) = self.layers()
        activations = [x]
        for weights, biases in hidden_layers:
            activations.append(np.maximum(activations[-1] @ weights + biases, 0))
        return [*activations, activations[-1] @ output_weights + output_bias]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one prediction per row of `x`."""
        return self._activations(x)[-1][:, 0]

    def loss_and_gradient(
        self, x: np.ndarray, y: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the sum of squared errors and its gradient, flattened to match `parameters`."""
        *inputs, output = self._activations(x)
        error = output - y[:, None]
        delta, gradients = 2 * error, []
        for (weights, _), activations in zip(reversed(self.layers()), reversed(inputs)):
            gradients += [delta.sum(axis=0), (activations.T @ delta).ravel()]
            delta = (delta @ weights.T) * (activations > 0)
        return float(np.sum(error * error)), np.concatenate(gradients[::-1])


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A network and the Adam optimizer state needed to resume training."""

    network: Network
    momentum: np.ndarray
    variance: np.ndarray
    steps: int = 0
    examples_seen: int = 0

    @classmethod
    def start(cls, network: Network) -> TrainingState:
        """Create the initial state, with both moment estimates set to zero."""
        return cls(
            network,
            np.zeros_like(network.parameters),
            np.zeros_like(network.parameters),
        )

    def step(
        self, gradient_sum: np.ndarray, n: int, learning_rate: float
    ) -> TrainingState:
        """Return the state after one Adam update using the mean gradient of `n` examples."""
        gradient, steps = gradient_sum / n, self.steps + 1
        momentum = BETA_1 * self.momentum + (1 - BETA_1) * gradient
        variance = BETA_2 * self.variance + (1 - BETA_2) * gradient * gradient
        denominator = np.sqrt(variance / (1 - BETA_2**steps)) + EPSILON
        update = learning_rate / (1 - BETA_1**steps) * momentum / denominator
        network = Network(self.network.sizes, self.network.parameters - update)
        return TrainingState(network, momentum, variance, steps, self.examples_seen + n)
