"""NumPy implementation of a GRU language model (Cho et al., 2014) over a stream of symbols.

The output is a class-factored softmax, P(class) * P(symbol | class), so a prediction needs
``n_classes + class_size`` logits rather than their product. ``END_TOKEN`` terminates each document
and, as an input, resets the hidden state. States have shape (unit, batch), so each gate is one
contiguous block.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from glyphmill.llm.arrays import (
    plan_time_steps,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    row_sums,
)

END_TOKEN = 0

# Backpropagation is truncated to WINDOW steps. A stream is split into up to MAX_BATCH_SIZE parallel
# sequences, or fewer if needed to get at least MIN_UPDATES updates.
WINDOW = 16
MAX_BATCH_SIZE = 512
MIN_UPDATES = 64

SCORE_CHUNK_SIZE = 1 << 13


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Symbol s is member ``s % class_size`` of class ``s // class_size``."""

    n_units: int = 16
    n_classes: int = 48
    class_size: int = 48

    @property
    def n_symbols(self) -> int:
        """The number of distinct symbols in the model."""
        return self.n_classes * self.class_size

    def unpack(self, parameters: np.ndarray) -> Weights:
        """Split a flat parameter vector into per-layer views without copying."""
        parts = np.split(parameters, self._offsets()[1:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._layers()))
        )

    def initial(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return random initial parameters, with output layers set to predict ``frequencies``."""
        rng = np.random.default_rng(seed)
        parameters = rng.normal(0, self.n_units**-0.5, self._offsets()[-1]).astype(
            np.float32
        )
        weights = self.unpack(parameters)
        by_class = frequencies.reshape(self.n_classes, self.class_size)
        weights.to_class[:], weights.to_member[:] = 0, 0
        weights.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        weights.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return parameters

    def _layers(self) -> list[tuple[int, ...]]:
        units, classes = self.n_units, self.n_classes
        gate_shape = (3 * units, units)
        output_shapes = [(classes, units + 1), (classes, self.class_size, units + 1)]
        return [(self.n_symbols, units), gate_shape, gate_shape, *output_shapes]

    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets([np.prod(layer) for layer in self._layers()])


class GruTrainer:
    """Train a GRU with Adam and truncated backpropagation through time."""

    def __init__(
        self, shape: ModelShape, parameters: np.ndarray, learning_rate: float
    ) -> None:
        self.shape = shape
        self.parameters = parameters.copy()
        self.learning_rate = learning_rate
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)
        self.n_updates = 0

    def read(self, symbols: np.ndarray) -> None:
        """Train on a stream of complete documents, carrying the hidden state across windows."""
        batch_size = int(
            np.clip(len(symbols) // (WINDOW * MIN_UPDATES), 1, MAX_BATCH_SIZE)
        )
        n_steps = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(stream, (batch_size, n_steps)).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.shape.n_units, batch_size), self.parameters.dtype)
        for start in range(0, n_steps, WINDOW):
            steps = slice(start, start + WINDOW)
            gradient, state = window_gradient(
                self.shape, self.parameters, state, inputs[steps], targets[steps]
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self.n_updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        # Gradients are summed over a window, so this epsilon damps updates for rare symbols.
        denom = np.sqrt(self.square / (1 - 0.99**self.n_updates)) + 0.1
        self.parameters -= (
            self.learning_rate / (1 - 0.9**self.n_updates) * self.mean / denom
        )


def window_gradient(
    shape: ModelShape,
    parameters: np.ndarray,
    state: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed cross-entropy gradient and the final state for a (step, batch) window."""
    gradient = np.zeros_like(parameters)
    weights = shape.unpack(parameters)
    grads = shape.unpack(gradient)
    units = shape.n_units
    embedded = weights.embedding.take(inputs, axis=0)
    state_mask = (inputs != END_TOKEN).astype(state.dtype)
    outputs = np.ones((*inputs.shape, units + 1), state.dtype)
    tape = []
    for step in range(len(inputs)):
        prev_state = state * state_mask[step]
        state, *cache = _forward_step(
            weights, weights.from_input @ embedded[step].T, prev_state
        )
        outputs[step, :, :units] = state.T
        tape.append((prev_state, *cache))

    d_outputs = _backprop_output_layers(
        weights, grads, outputs.reshape(-1, units + 1), targets.ravel()
    )
    d_outputs = d_outputs.reshape(outputs.shape)
    d_state = np.zeros_like(state)
    d_embedded = np.empty((units, *inputs.shape), state.dtype)
    for step in reversed(range(len(inputs))):
        prev_state, gates, candidate_proj, candidate = tape[step]
        update, reset = gates[:units], gates[units:]
        d_state += d_outputs[step, :, :units].T
        d_candidate = d_state * update
        d_preactivation = d_candidate * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [
                d_state * (candidate - prev_state),
                d_preactivation * candidate_proj,
                d_preactivation,
            ]
        )
        d_gates[: 2 * units] *= gates * (1 - gates)
        grads.from_input[:] += d_gates @ embedded[step]
        d_embedded[:, step] = weights.from_input.T @ d_gates
        d_gates[2 * units :] *= reset
        grads.from_state[:] += d_gates @ prev_state.T
        d_state = (d_state - d_candidate + weights.from_state.T @ d_gates) * state_mask[
            step
        ]

    rows = inputs.ravel().astype(np.intp)
    for unit in range(units):
        grads.embedding[:, unit] = np.bincount(
            rows, d_embedded[unit].ravel(), shape.n_symbols
        )
    return gradient, state


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document in a stream, without truncation.

    Each document is a separate sequence in the batch, and its state is carried across windows.
    """
    units = weights.embedding.shape[1]
    longest_first, n_active = plan_time_steps(offsets)
    starts = offsets[longest_first]
    state = np.zeros((units, len(starts)), weights.embedding.dtype)
    log_probs = np.empty(len(symbols), state.dtype)
    for steps in slice_by_size(n_active, SCORE_CHUNK_SIZE):
        batch_sizes = n_active[steps]
        positions = starts[concat_ranges(0, batch_sizes)] + np.repeat(
            np.arange(steps.start, steps.stop), batch_sizes
        )
        input_proj = (
            weights.from_input
            @ weights.embedding.take(symbols[positions - 1], axis=0).T
        )
        outputs = np.ones((len(positions), units + 1), state.dtype)
        for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist()):
            state = _forward_step(
                weights, input_proj[:, start:end], state[:, : end - start]
            )[0]
            outputs[start:end, :units] = state.T
        prediction = _predict(weights, outputs, symbols[positions])
        log_probs[positions[prediction.order]] = prediction.log_likelihoods
    return row_sums(log_probs, offsets)


def _forward_step(
    weights: Weights, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state, followed by the activations needed for backpropagation."""
    units = len(state)
    state_proj = weights.from_state @ state
    gates = state_proj[: 2 * units]
    candidate_proj = state_proj[2 * units :]
    gates += input_proj[: 2 * units]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    candidate = np.tanh(input_proj[2 * units :] + gates[units:] * candidate_proj)
    return state + gates[:units] * (candidate - state), gates, candidate_proj, candidate


class _Prediction(NamedTuple):
    """Class and member softmax results, permuted by ``order`` to group them by target class."""

    order: np.ndarray
    outputs: np.ndarray
    stretches: list[tuple[int, slice]]
    class_errors: np.ndarray
    member_errors: np.ndarray
    log_likelihoods: np.ndarray


def _predict(weights: Weights, outputs: np.ndarray, targets: np.ndarray) -> _Prediction:
    class_size = weights.to_member.shape[1]
    order = np.argsort(targets // class_size, kind="stable")
    outputs = outputs.take(order, axis=0)
    classes, members = np.divmod(targets[order], class_size)
    bounds = enumerate(pairwise(lengths_to_offsets(np.bincount(classes)).tolist()))
    class_slices = [
        (class_id, slice(start, end))
        for class_id, (start, end) in bounds
        if end > start
    ]

    class_logits = weights.to_class @ outputs.T
    member_logits = np.empty((class_size, len(order)), outputs.dtype)
    for class_id, rows in class_slices:
        np.matmul(
            weights.to_member[class_id], outputs[rows].T, out=member_logits[:, rows]
        )
    log_probs = _softmax_loss_backward(class_logits, classes) + _softmax_loss_backward(
        member_logits, members
    )
    return _Prediction(
        order, outputs, class_slices, class_logits, member_logits, log_probs
    )


def _softmax_loss_backward(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the target log probabilities and overwrite ``logits`` with the loss gradient."""
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    np.exp(logits, out=logits)
    sum_exp = logits.sum(axis=0)
    logits *= 1 / sum_exp
    logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp)


def _backprop_output_layers(
    weights: Weights, grads: Weights, outputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Write the output layer gradients to ``grads`` and return the gradient for ``outputs``."""
    prediction = _predict(weights, outputs, targets)
    grads.to_class[:] = prediction.class_errors @ prediction.outputs
    d_outputs = prediction.class_errors.T @ weights.to_class
    for class_id, rows in prediction.stretches:
        d_member_logits = prediction.member_errors[:, rows]
        grads.to_member[class_id] = d_member_logits @ prediction.outputs[rows]
        d_outputs[rows] += d_member_logits.T @ weights.to_member[class_id]
    inverse_order = np.empty_like(prediction.order)
    inverse_order[prediction.order] = np.arange(len(inverse_order))
    return d_outputs.take(inverse_order, axis=0)
