"""A NumPy bidirectional LSTM that outputs one probability per time step.

Sequences are concatenated into one matrix without padding. At each time step, a single matrix
product advances all active sequences.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

DIRECTIONS = (1, -1)
MAX_GRADIENT_NORM = 1.0

# Adam's published defaults: the two moment decay rates, and epsilon to avoid division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


class BiLstm(NamedTuple):
    """LSTM weights per direction. Gate columns are ordered input, forget, output, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, features: int, hidden: int, rng: np.random.Generator) -> BiLstm:
        """Create a network with small random weights and a forget gate bias of 1."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[1] ** -0.5, shape).astype(np.float32)

        gate_bias = np.zeros((2, 4 * hidden), np.float32)
        gate_bias[:, hidden : 2 * hidden] = 1
        weights = init_weights(2, features, 4 * hidden), init_weights(
            2, hidden, 4 * hidden
        )
        return cls(
            *weights, gate_bias, init_weights(2, hidden), np.zeros(1, np.float32)
        )

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``inputs``, given its full sequence."""
        return self._read([self._run(side, inputs, lengths) for side in range(2)])

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean log loss by backpropagation through time."""
        tapes: list[list] = [[], []]
        states = [self._run(side, inputs, lengths, tapes[side]) for side in range(2)]
        error = (self._read(states) - labels) / len(labels)
        grads = BiLstm(*map(np.zeros_like, self))
        grads.bias[:] = error.sum()
        for side in range(2):
            hidden = self.readout.shape[1]
            d_gates = np.zeros((len(inputs), 4 * hidden), inputs.dtype)
            d_state_next, d_cell_next = np.zeros(
                (2, len(lengths), hidden), inputs.dtype
            )
            for rows, gates, prev_state, prev_cell, tanh_cell in reversed(tapes[side]):
                input_gate, forget_gate, output_gate, candidate = gates
                d_state = (
                    np.outer(error[rows], self.readout[side])
                    + d_state_next[: len(rows)]
                )
                d_cell = (
                    d_state * output_gate * (1 - tanh_cell**2)
                    + d_cell_next[: len(rows)]
                )
                d_gates[rows] = d_step_gates = np.hstack(
                    [
                        d_cell * candidate * input_gate * (1 - input_gate),
                        d_cell * prev_cell * forget_gate * (1 - forget_gate),
                        d_state * tanh_cell * output_gate * (1 - output_gate),
                        d_cell * input_gate * (1 - candidate**2),
                    ]
                )
                grads.from_state[side] += prev_state.T @ d_step_gates
                d_state_next[: len(rows)] = d_step_gates @ self.from_state[side].T
                d_cell_next[: len(rows)] = d_cell * forget_gate
            grads.from_input[side] = inputs.T @ d_gates
            grads.gate_bias[side] = d_gates.sum(axis=0)
            grads.readout[side] = error @ states[side]
        return grads

    def _read(self, states: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(
            states[0] @ self.readout[0] + states[1] @ self.readout[1] + self.bias
        )

    def _run(
        self,
        side: int,
        inputs: np.ndarray,
        lengths: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return one direction's hidden states, saving activations to ``tape`` for backprop."""
        hidden = self.readout.shape[1]
        input_projection = inputs @ self.from_input[side] + self.gate_bias[side]
        states = np.zeros((len(inputs), hidden), inputs.dtype)
        state = cell = np.zeros((len(lengths), hidden), inputs.dtype)
        for rows in _time_steps(lengths, DIRECTIONS[side]):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preact = input_projection[rows] + prev_state @ self.from_state[side]
            preact = preact.reshape(-1, 4, hidden).swapaxes(0, 1)
            input_gate, forget_gate, output_gate, candidate = gates = (
                *_sigmoid(preact[:3]),
                np.tanh(preact[3]),
            )
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[rows] = state = output_gate * tanh_cell
            if tape is not None:
                tape.append((rows, gates, prev_state, prev_cell, tanh_cell))
        return states


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    *,
    hidden: int,
    updates: int,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> BiLstm:
    """Train on sequences of inputs and binary labels using Adam with linear learning rate decay."""
    rng = np.random.default_rng(0)
    network = BiLstm.random(examples[0][0].shape[1], hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for update in range(1, updates + 1):
        inputs, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        grads = network.gradients(
            np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        norm = np.sqrt(sum(np.vdot(grad, grad) for grad in grads))
        bias_correction = np.sqrt(1 - SQUARE_DECAY**update) / (1 - MEAN_DECAY**update)
        step_size = float(
            learning_rate * bias_correction * (1 - (update - 1) / updates)
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad /= max(norm / MAX_GRADIENT_NORM, 1)
            m += (1 - MEAN_DECAY) * (grad - m)
            v += (1 - SQUARE_DECAY) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + EPSILON)
    return network


def _time_steps(lengths: np.ndarray, direction: int) -> list[np.ndarray]:
    """Return the row indices of the active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)
    start_rows = (ends - lengths if direction > 0 else ends - 1)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        start_rows[:count] + direction * step
        for step, count in enumerate(active_counts)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
