"""A bidirectional LSTM for batched sequence labeling, implemented in NumPy.

All sequences are concatenated into one matrix. Time step ``t`` processes the ``t``-th element of
every sequence that is long enough, in both directions at once. No padding is needed, so a very
long sequence only adds cost proportional to its own length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from termloom.llm.words import sizes_to_offsets, offsets_to_parent_indices

# Adam (Kingma and Ba, 2015) with decoupled weight decay and a learning rate that decays linearly to zero.
PEAK_RATE = 0.01
MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.99
WEIGHT_DECAY = 0.05

Weights = dict[str, np.ndarray]
# Inputs, sequence lengths and labels.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


class BiLstm:
    """A dense embedding, forward and backward LSTMs, and a hidden layer over their concatenated outputs."""

    def __init__(self, n_inputs: int, width: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        self._width = width
        weights = {
            "embed": init_weights(n_inputs, width),
            "embed_bias": np.zeros(width),
            # Per direction: maps the input and hidden state to the input, forget and output gates and cell candidate.
            "gates": init_weights(2, 2 * width, 4 * width),
            "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], width), (2, 1, 1)),
            "hidden": init_weights(3 * width, width),
            "hidden_bias": np.zeros(width),
            "output": init_weights(width, 1),
            "output_bias": np.zeros(1),
        }
        self.weights: Weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Apply the embedding layer. Rows are independent, so wide inputs can be processed in chunks of rows."""
        return np.tanh(inputs @ self.weights["embed"] + self.weights["embed_bias"])

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each element."""
        return self._read_out(self._with_context(embedded, _StepSchedule(lengths)))[1]

    def train(
        self,
        batches: Sequence[Callable[[], Batch]],
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Run ``n_steps`` gradient steps, reshuffling the batches every epoch."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(n_steps // len(batches) + 1)]
        )
        for step, batch_index in enumerate(order[:n_steps], 1):
            learning_rate = PEAK_RATE * (1 - (step - 1) / n_steps)
            for name, grad in self.loss_and_slopes(*batches[batch_index]())[1].items():
                exp_avg[name] += (1 - MOMENTUM) * (grad - exp_avg[name])
                exp_avg_sq[name] += (1 - SQUARE_MOMENTUM) * (
                    grad * grad - exp_avg_sq[name]
                )
                rms = np.sqrt(exp_avg_sq[name] / (1 - SQUARE_MOMENTUM**step)) + 1e-7
                update = exp_avg[name] / (1 - MOMENTUM**step) / rms
                self.weights[name] -= learning_rate * (
                    update + WEIGHT_DECAY * self.weights[name]
                )

    def loss_and_slopes(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Compute the mean cross-entropy loss and its gradients using backpropagation through time."""
        weights = self.weights
        width = self._width
        schedule = _StepSchedule(lengths)
        cache = []
        embedded = self.embed(inputs)
        context = self._with_context(embedded, schedule, cache)
        hidden, logits = self._read_out(context)

        d_logits = ((_sigmoid(logits) - labels) / len(labels))[:, None]
        d_hidden = d_logits * weights["output"].T * (hidden > 0)
        d_embedded, *d_states = np.hsplit(d_hidden @ weights["hidden"].T, 3)
        d_states = np.stack(
            [d_state[order] for d_state, order in zip(d_states, schedule.orders)]
        )

        d_preact = np.empty((2, len(labels), 4 * width), logits.dtype)
        d_state, d_cell = np.zeros((2, 2, len(lengths), width), logits.dtype)
        w_input, w_recurrent = np.split(weights["gates"].swapaxes(1, 2), 2, axis=2)
        for (start, end), (_, gates, candidate, prev_cell, tanh_cell) in zip(
            reversed(schedule.steps), reversed(cache)
        ):
            n_active, (input_gate, forget_gate, output_gate) = (
                end - start,
                _split_gates(gates),
            )
            d_output = d_state[:, :n_active] + d_states[:, start:end]
            d_new_cell = d_cell[:, :n_active] + d_output * output_gate * (
                1 - tanh_cell * tanh_cell
            )
            d_gates = np.concatenate(
                [d_new_cell * candidate, d_new_cell * prev_cell, d_output * tanh_cell],
                axis=2,
            )
            d_preact[:, start:end, :-width] = d_gates * gates * (1 - gates)
            d_preact[:, start:end, -width:] = (
                d_new_cell * input_gate * (1 - candidate * candidate)
            )
            d_state[:, :n_active], d_cell[:, :n_active] = (
                d_preact[:, start:end] @ w_recurrent,
                d_new_cell * forget_gate,
            )
        for order, d_input in zip(schedule.orders, d_preact @ w_input):
            d_embedded[order] += d_input
        d_embedded *= 1 - embedded * embedded

        grads = {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "gates": np.concatenate(
                [gate_input for gate_input, *_ in cache], axis=1
            ).swapaxes(1, 2)
            @ d_preact,
            "gate_bias": d_preact.sum(axis=1, keepdims=True),
            "hidden": context.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), grads

    def _with_context(
        self, embedded: np.ndarray, schedule: _StepSchedule, cache: list | None = None
    ) -> np.ndarray:
        """Concatenate each embedding with the forward and backward hidden states at its position."""
        width = self._width
        inputs = embedded[schedule.orders]
        states = np.empty_like(inputs)
        state = cell = np.zeros((2, schedule.n_sequences, width), embedded.dtype)
        for start, end in schedule.steps:
            prev_state = state[:, : end - start]
            prev_cell = cell[:, : end - start]
            gate_input = np.concatenate([inputs[:, start:end], prev_state], axis=2)
            preact = gate_input @ self.weights["gates"] + self.weights["gate_bias"]
            gates = _sigmoid(preact[..., :-width])
            candidate = np.tanh(preact[..., -width:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[:, start:end] = state = output_gate * tanh_cell
            if cache is not None:
                cache.append((gate_input, gates, candidate, prev_cell, tanh_cell))
        return np.hstack(
            [
                embedded,
                *(
                    outputs[np.argsort(order)]
                    for outputs, order in zip(states, schedule.orders)
                ),
            ]
        )

    def _read_out(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = (context @ self.weights["hidden"] + self.weights["hidden_bias"]).clip(
            min=0
        )
        return (
            hidden,
            (hidden @ self.weights["output"] + self.weights["output_bias"]).ravel(),
        )


class _StepSchedule:
    """The processing order of the elements in each direction, and the slice of that order for each time step.

    Sequences are sorted by descending length within a step, so active ones are always the first rows of the state.
    """

    def __init__(self, lengths: np.ndarray):
        offsets = sizes_to_offsets(lengths)
        sequence_ids = offsets_to_parent_indices(offsets)
        positions = np.arange(len(sequence_ids)) - offsets[sequence_ids]
        time_steps = (positions, lengths[sequence_ids] - 1 - positions)
        self.n_sequences = len(lengths)
        self.orders = np.stack(
            [np.lexsort((sequence_ids, -lengths[sequence_ids], t)) for t in time_steps]
        )
        self.steps = list(pairwise(sizes_to_offsets(np.bincount(positions)).tolist()))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = gates.shape[-1] // 3
    return gates[..., :width], gates[..., width:-width], gates[..., -width:]
