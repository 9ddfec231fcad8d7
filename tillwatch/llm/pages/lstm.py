"""A bidirectional LSTM for batched sequence labelling.

Sequences are concatenated in one matrix without padding: timestep t processes those longer than t.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tillwatch.llm.scoring.lasso import sigmoid

_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


class BiLstm(NamedTuple):
    """Model weights. Axis 0 is the direction. Gate order is input, forget, output, candidate."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return per-row log-odds of label 1. Sequence i spans rows `offsets[i]:offsets[i + 1]`."""
        return self._read_out(
            [self._sweep(direction, features, offsets) for direction in (0, 1)]
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean log loss by backpropagation through time."""
        tapes = [], []
        states = [self._sweep(i, features, offsets, tapes[i]) for i in (0, 1)]
        d_logits = (sigmoid(self._read_out(states)) - labels) / len(labels)
        gradient = self._make(map(np.zeros_like, self))
        gradient.output_bias[:] = d_logits.sum()
        for direction, tape in enumerate(tapes):
            d_preacts, prev_states = self._unwind(
                direction, tape, d_logits, len(offsets) - 1
            )
            gradient.input_weights[direction] = features.T @ d_preacts
            gradient.state_weights[direction] = prev_states.T @ d_preacts
            gradient.gate_biases[direction] = d_preacts.sum(axis=0)
            gradient.output_weights[direction] = d_logits @ states[direction]
        return gradient

    def _read_out(self, states: list[np.ndarray]) -> np.ndarray:
        return sum(map(np.matmul, states, self.output_weights)) + self.output_bias

    def _sweep(
        self,
        direction: int,
        features: np.ndarray,
        offsets: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return one direction's hidden states, recording activations on `tape` for `_unwind`."""
        size = self.output_weights.shape[1]
        x_proj = features @ self.input_weights[direction] + self.gate_biases[direction]
        states = np.zeros((len(features), size), x_proj.dtype)
        state = cell = np.zeros((len(offsets) - 1, size), x_proj.dtype)
        for rows in _iter_timesteps(offsets, backwards=bool(direction)):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preact = (
                x_proj[rows] + prev_state @ self.state_weights[direction]
            ).reshape(-1, 4, size)
            gates = sigmoid(preact[:, :3])
            candidate = np.tanh(preact[:, 3])
            cell = gates[:, 0] * candidate + gates[:, 1] * prev_cell
            tanh_cell = np.tanh(cell)
            states[rows] = state = gates[:, 2] * tanh_cell
            if tape is not None:
                tape.append((rows, gates, candidate, tanh_cell, prev_cell, prev_state))
        return states

    def _unwind(
        self, direction: int, tape: list, d_logits: np.ndarray, num_sequences: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate to get each row's gate pre-activation gradients and prior hidden state."""
        size = self.output_weights.shape[1]
        d_preacts = np.zeros((len(d_logits), 4 * size), d_logits.dtype)
        prev_states = np.zeros((len(d_logits), size), d_logits.dtype)
        d_state_next, d_cell_next = np.zeros((2, num_sequences, size), d_logits.dtype)
        for rows, gates, candidate, tanh_cell, prev_cell, prev_state in reversed(tape):
            active = len(rows)
            d_state = (
                d_logits[rows, None] * self.output_weights[direction]
                + d_state_next[:active]
            )
            d_cell = d_state * gates[:, 2] * (1 - tanh_cell**2) + d_cell_next[:active]
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell]
            )
            d_sigmoid = (gates * (1 - gates)).reshape(active, -1)
            d_preact = np.hstack(
                [d_gates * d_sigmoid, d_cell * gates[:, 0] * (1 - candidate**2)]
            )
            d_preacts[rows], prev_states[rows] = d_preact, prev_state
            d_state_next[:active] = d_preact @ self.state_weights[direction].T
            d_cell_next[:active] = d_cell * gates[:, 1]
        return d_preacts, prev_states


def init_lstm(input_dim: int, size: int, rng: np.random.Generator) -> BiLstm:
    """Initialize a network with `input_dim` features and `size` hidden units per direction."""
    shapes = (
        (2, input_dim, 4 * size),
        (2, size, 4 * size),
        (2, 4 * size),
        (2, size),
        (1,),
    )
    network = BiLstm(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    network.gate_biases[:, size : 2 * size] += 1
    return network


def train(
    network: BiLstm, batches: Iterable[tuple[np.ndarray, ...]], steps: int
) -> None:
    """Train `network` in place with AdamW on `steps` batches of (features, offsets, labels)."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, m, v in zip(
            network, network.gradient(*batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)


def _iter_timesteps(offsets: np.ndarray, backwards: bool) -> Iterator[np.ndarray]:
    """Yield each timestep's row indices, longest sequence first to keep batch positions stable."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows = (offsets[1:] - 1 if backwards else offsets[:-1])[order]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    for step, batch_size in enumerate(batch_sizes):
        yield start_rows[:batch_size] + (-step if backwards else step)
