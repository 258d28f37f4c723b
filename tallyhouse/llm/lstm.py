"""A bidirectional LSTM in NumPy that predicts a probability for each timestep of a sequence.

A batch is a matrix of concatenated sequences, one row per timestep, plus their ``lengths``. Sequences are
processed in lockstep and leave the batch as they end, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tallyhouse.llm.batches import offsets

HIDDEN_UNITS = 24
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1

_DIRECTIONS = ("forward", "backward")


class BidirectionalLstm:
    """A sequence labeller with a dense embedding layer, one LSTM per direction and a sigmoid output layer."""

    def __init__(
        self,
        input_size: int,
        hidden: int = HIDDEN_UNITS,
        seed: int = 0,
        dtype: type = np.float32,
    ) -> None:
        rng = np.random.default_rng(seed)
        shapes = {
            "embed": (input_size, hidden),
            **dict.fromkeys(_DIRECTIONS, (2 * hidden, 4 * hidden)),
            "judge": (2 * hidden, 1),
        }
        self.hidden = hidden
        self.weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape).astype(dtype)
            for name, shape in shapes.items()
        }
        self.weights |= {
            f"{name}_bias": np.zeros(shape[1], dtype) for name, shape in shapes.items()
        }

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        embedded = np.tanh(self._layer("embed", inputs))
        states = np.hstack(
            [self._read(direction, embedded, lengths) for direction in _DIRECTIONS]
        )
        return _sigmoid(self._layer("judge", states))[:, 0]

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train with Adam on ``steps`` batches of (inputs, lengths, labels), decaying the learning rate to zero."""
        moment1, moment2 = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for name, gradient in self.gradients(*batch).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                update = (
                    moment1[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-8)
                )
                self.weights[name] -= learning_rate * (
                    update + WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        gradients = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }

        def backprop_layer(
            name: str, layer_inputs: np.ndarray, grad: np.ndarray
        ) -> np.ndarray:
            gradients[name] += layer_inputs.T @ grad
            gradients[f"{name}_bias"] += grad.sum(axis=0)
            return grad @ self.weights[name].T

        embedded = np.tanh(self._layer("embed", inputs))
        tapes = {direction: [] for direction in _DIRECTIONS}
        states = np.hstack(
            [
                self._read(direction, embedded, lengths, tape)
                for direction, tape in tapes.items()
            ]
        )
        grad = (_sigmoid(self._layer("judge", states)) - labels[:, None]) / len(labels)
        d_states_by_direction = np.hsplit(backprop_layer("judge", states, grad), 2)
        d_embedded = np.zeros_like(embedded)
        for (direction, tape), d_states in zip(tapes.items(), d_states_by_direction):
            d_state_next, d_cell_next = np.zeros(
                (2, len(lengths), self.hidden), embedded.dtype
            )
            for rows, gate_inputs, gates, candidate, prev_cell, cell_tanh in reversed(
                tape
            ):
                num_active = len(rows)
                input_gate, forget_gate, output_gate = self._split(gates)
                d_state = d_states[rows] + d_state_next[:num_active]
                d_cell = d_cell_next[:num_active] + d_state * output_gate * (
                    1 - cell_tanh**2
                )
                d_gates = (
                    np.hstack(
                        [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh]
                    )
                    * gates
                    * (1 - gates)
                )
                grad = backprop_layer(
                    direction,
                    gate_inputs,
                    np.hstack([d_gates, d_cell * input_gate * (1 - candidate**2)]),
                )
                d_embedded[rows] += grad[:, : self.hidden]
                d_state_next[:num_active], d_cell_next[:num_active] = (
                    grad[:, self.hidden :],
                    d_cell * forget_gate,
                )
        backprop_layer("embed", inputs, d_embedded * (1 - embedded**2))
        return gradients

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _split(self, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            gates[:, : self.hidden],
            gates[:, self.hidden : -self.hidden],
            gates[:, -self.hidden :],
        )

    def _read(
        self,
        direction: str,
        embedded: np.ndarray,
        lengths: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return the hidden state at every timestep. If ``tape`` is given, record activations for backpropagation."""
        states = np.zeros_like(embedded)
        state = cell = np.zeros((len(lengths), self.hidden), embedded.dtype)
        for rows in _iter_timesteps(lengths, direction):
            gate_inputs = np.hstack([embedded[rows], state[: len(rows)]])
            prev_cell = cell[: len(rows)]
            preactivations = self._layer(direction, gate_inputs)
            gates = _sigmoid(preactivations[:, : -self.hidden])
            candidate = np.tanh(preactivations[:, -self.hidden :])
            input_gate, forget_gate, output_gate = self._split(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[rows] = state = output_gate * cell_tanh
            if tape is not None:
                tape.append((rows, gate_inputs, gates, candidate, prev_cell, cell_tanh))
        return states


def _iter_timesteps(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the row indices for each timestep, longest sequence first so that active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    bounds = offsets(lengths)
    starts, stride = (
        (bounds[order], 1) if direction == "forward" else (bounds[order + 1] - 1, -1)
    )
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:num_active] + stride * step


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
