"""Batched NumPy classifier (sigmoid hidden layer, softmax output) and its Adam optimiser."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from glyphmill.functions.labels import N_CLASSES, PROBABILITY_FLOOR
from glyphmill.functions.pixels import DIGIT_PIXELS, MAX_PIXEL_VALUE

DEFAULT_HIDDEN = 50

# Adam's published defaults (Kingma and Ba, 2015): step size, moment decay rates and epsilon.
DEFAULT_LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8

# Scoring always multiplies matrices with this many rows. They fit in the CPU cache, and
# an image's result is bitwise identical regardless of the input batch size.
SCORING_ROWS = 96


def count_parameters(n_inputs: int, n_hidden: int) -> int:
    """Return the total number of weights and biases in a network."""
    return (n_inputs + 1) * n_hidden + (n_hidden + 1) * N_CLASSES


def parameter_keys(n_inputs: int, n_hidden: int) -> np.ndarray:
    """Return parameter keys in weight vector order, as three rows: ``layer``, ``i`` and ``j``."""
    hidden_keys = np.mgrid[1:2, -1:n_inputs, 0:n_hidden].reshape(3, -1)
    output_keys = np.mgrid[2:3, -1:n_hidden, 0:N_CLASSES].reshape(3, -1)
    return np.hstack([hidden_keys, output_keys]).astype(np.int32)


def _input_divisor(inputs: np.ndarray) -> int:
    """Return the divisor that scales integer pixels to 0..1, or 1 for floating-point features.

    It is applied after matrix multiplication, since the product has fewer elements than the input.
    """
    return 1 if inputs.dtype.kind == "f" else MAX_PIXEL_VALUE


@dataclass(frozen=True, eq=False)
class Network:
    """A classifier whose parameters are stored in a flat vector, ordered by ``(layer, i, j)``.

    ``i`` is the input unit, or -1 for the bias, and ``j`` is the output unit.
    """

    n_inputs: int
    n_hidden: int
    weights: np.ndarray

    @classmethod
    def random(
        cls, n_inputs: int = DIGIT_PIXELS, n_hidden: int = DEFAULT_HIDDEN, seed: int = 0
    ) -> Network:
        """Initialise a network with uniform kernels (Glorot and Bengio, 2010) and zero biases."""
        network = cls(
            n_inputs, n_hidden, np.zeros(count_parameters(n_inputs, n_hidden))
        )
        rng = np.random.default_rng(seed)
        for layer in network._layers(network.weights):
            kernel = layer[1:]
            limit = np.sqrt(6 / sum(kernel.shape))
            kernel[:] = rng.uniform(-limit, limit, kernel.shape)
        return network

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of ``inputs``."""
        result = np.empty((len(inputs), N_CLASSES))
        buffer = np.zeros((SCORING_ROWS, self.n_inputs))
        divisor = _input_divisor(inputs)
        for start in range(0, len(inputs), SCORING_ROWS):
            rows = inputs[start : start + SCORING_ROWS]
            buffer[: len(rows)] = rows
            result[start : start + len(rows)] = self._forward(buffer, divisor)[1][
                : len(rows)
            ]
        return result

    def score(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and loss. Ties resolve to the lowest class index."""
        probabilities = self.probabilities(inputs)
        label_probs = probabilities[np.arange(len(labels)), labels]
        return probabilities.argmax(axis=1), -np.log(
            np.maximum(label_probs, PROBABILITY_FLOOR)
        )

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's mean cross-entropy, ordered like ``weights``."""
        values = inputs.astype(np.float64)
        divisor = _input_divisor(inputs)
        hidden, output_error = self._forward(values, divisor)
        output_error[np.arange(len(labels)), labels] -= 1
        output_error /= len(labels)
        hidden_error = (
            output_error @ self._layers(self.weights)[1][1:].T * hidden * (1 - hidden)
        )

        gradient = np.empty_like(self.weights)
        hidden_grad, output_grad = self._layers(gradient)
        hidden_grad[0], output_grad[0] = hidden_error.sum(axis=0), output_error.sum(
            axis=0
        )
        np.matmul(values.T, hidden_error / divisor, out=hidden_grad[1:])
        np.matmul(hidden.T, output_error, out=output_grad[1:])
        return gradient

    def _layers(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both layers as views of ``vector``; row 0 is the bias, the rest the kernel."""
        offset = (self.n_inputs + 1) * self.n_hidden
        return vector[:offset].reshape(-1, self.n_hidden), vector[offset:].reshape(
            -1, N_CLASSES
        )

    def _forward(
        self, values: np.ndarray, divisor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hidden_layer, output_layer = self._layers(self.weights)
        with np.errstate(over="ignore"):
            hidden = 1 / (
                1 + np.exp(-(values @ hidden_layer[1:] / divisor + hidden_layer[0]))
            )
        logits = hidden @ output_layer[1:] + output_layer[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Bias-corrected Adam optimiser that updates a copy of the given network.

    ``state`` stacks the weights and the decayed sums of gradients and squared gradients.
    Together with ``n_steps``, it is enough to resume an epoch in another task.
    """

    def __init__(self, start: Network, learning_rate: float):
        self.learning_rate = learning_rate
        self.n_steps = 0
        self.state = np.zeros((3, start.weights.size))
        self.state[0] = start.weights
        self.network = Network(start.n_inputs, start.n_hidden, self.state[0])

    def restore(self, state: bytes, n_steps: int) -> None:
        """Restore the serialised state and step count of another optimiser."""
        self.state[:] = np.frombuffer(state).reshape(self.state.shape)
        self.n_steps = n_steps

    def step(self, gradient: np.ndarray) -> None:
        """Apply one weight update. ``gradient`` is overwritten as a scratch buffer."""
        weights, gradient_sum, square_sum = self.state
        self.n_steps += 1
        gradient_sum *= BETA_1
        gradient_sum += gradient
        square_sum *= BETA_2
        square_sum += np.square(gradient, out=gradient)

        # These factors convert the sums to bias-corrected moments. Applying them to the scalars
        # instead of the vectors saves four passes over the parameters.
        mean_scale = (1 - BETA_1) / (1 - BETA_1**self.n_steps)
        rms_scale = np.sqrt((1 - BETA_2) / (1 - BETA_2**self.n_steps))
        update = np.sqrt(square_sum, out=gradient)
        update += EPSILON / rms_scale
        np.divide(gradient_sum, update, out=update)
        update *= self.learning_rate * mean_scale / rms_scale
        weights -= update
