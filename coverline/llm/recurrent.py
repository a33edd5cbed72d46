"""A bidirectional GRU for byte-level sequence labeling, and its training loop.

Each window is a column of the input matrix. Both directions are computed in the same array operations, using an axis
of length two for forward and backward. The gate order is update, reset, candidate.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = 257
_GATE_SATURATION = 50.0
_MAX_GRADIENT_NORM = 1.0


class RecurrentNetwork(NamedTuple):
    """GRU weights. Bytes are one-hot, so ``inputs`` is a lookup table by direction and symbol, bias included."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, units: int, n_classes: int, rng: np.random.Generator
    ) -> RecurrentNetwork:
        """Initialize small random weights. Padding saturates the update gate, so it changes no state or weights."""
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, units))
        inputs[0] += 1
        inputs[0, PADDING::_VOCAB_SIZE] = _GATE_SATURATION
        recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
        output = rng.normal(0, units**-0.5, (2, n_classes, units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, output, np.zeros((n_classes, 1)))
            )
        )

    def probabilities(
        self, windows: np.ndarray, initial_state: np.ndarray | None = None
    ) -> np.ndarray:
        """Return per-byte class probabilities with shape (position, class, window), zeroed at padding.

        ``initial_state`` is the initial hidden state, with shape (direction, window, unit).
        """
        indices = _get_bidirectional_indices(windows, windows)
        states = np.empty((*indices.shape, self.inputs.shape[-1]), self.inputs.dtype)
        self._run(
            indices,
            np.zeros_like(states[0]) if initial_state is None else initial_state,
            states,
        )
        return self._classify(states, windows)

    def advance(
        self, forward: np.ndarray, backward: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Return the final hidden state of each direction. The two directions may process different windows."""
        return self._run(
            _get_bidirectional_indices(forward, backward),
            state,
            itertools.repeat(np.empty_like(state)),
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> RecurrentNetwork:
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
        indices = _get_bidirectional_indices(windows, windows)
        mask = (windows != PADDING)[:, None]
        states, gates, candidates, hidden_proj = map(
            np.stack, zip(*self._read(indices))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        one_hot_labels = (np.arange(len(self.bias))[:, None] == labels) & mask
        d_logits = (self._classify(states, windows) - one_hot_labels) / int(mask.sum())
        d_outputs = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_outputs.mT @ self.output

        # Local derivatives of the hidden state with respect to the three gate pre-activations.
        update, reset = gates[:, 0], gates[:, 1]
        candidate_deriv = (1 - update) * (1 - candidates**2)
        update_deriv = (prev_states - candidates) * update * (1 - update)
        reset_deriv = candidate_deriv * hidden_proj * reset * (1 - reset)
        recurrent_deriv = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
        )
        for step in range(len(indices) - 1, 0, -1):
            d_via_gates = (
                (d_states[step] * recurrent_deriv[step]) @ self.recurrent.mT
            ).sum(axis=0)
            d_states[step - 1] += d_states[step] * update[step] + d_via_gates

        units = states.shape[-1]
        flat_idx = (indices[..., None] * units + np.arange(units)).ravel()
        d_gates = [
            (d_states * deriv).ravel()
            for deriv in (update_deriv, reset_deriv, candidate_deriv)
        ]
        return RecurrentNetwork(
            np.stack(
                [np.bincount(flat_idx, grad, self.inputs[0].size) for grad in d_gates]
            ).reshape(self.inputs.shape),
            (prev_states[:, None].mT @ (d_states[:, None] * recurrent_deriv)).sum(
                axis=0
            ),
            (d_outputs @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(
        self, indices: np.ndarray, state: np.ndarray, out_buffers: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Run an in-place version of :meth:`_read` for inference, writing only each new state to its output buffer.

        The sigmoid is ``1 / (1 + exp(-x))``, so the gate weights are negated and the gates are applied by division.
        """
        inputs, recurrent = (
            np.concatenate([-weights[:2], weights[2:]])
            for weights in (self.inputs, self.recurrent)
        )
        input_proj, scratch = np.empty((2, 3, *state.shape), state.dtype)
        (update, reset, candidate), gates, gates_in, candidate_in = (
            scratch,
            scratch[:2],
            input_proj[:2],
            input_proj[2],
        )
        one = np.array(1, state.dtype)
        with np.errstate(over="ignore"):
            for step_indices, out in zip(indices, out_buffers):
                inputs.take(step_indices, 1, input_proj, "clip")
                np.matmul(state, recurrent, scratch)
                gates += gates_in
                np.exp(gates, gates)
                gates += one
                candidate /= reset
                candidate += candidate_in
                np.tanh(candidate, candidate)
                state = np.subtract(state, candidate, out)
                state /= update
                state += candidate
        return state

    def _read(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state, update and reset gates, candidate, and the candidate's recurrent projection."""
        state = np.zeros((*indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_indices in indices:
            input_proj = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            state = candidate + gates[0] * (state - candidate)
            yield state, gates, candidate, hidden_proj[2]

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states.mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (windows != PADDING)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )


def train(
    network: RecurrentNetwork,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> RecurrentNetwork:
    """Train in place for ``steps`` steps, using Adam with gradient clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        grads = network.gradient(windows, labels)
        norm = np.sqrt(sum(float((param_grad**2).sum()) for param_grad in grads))
        step_size = learning_rate * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad * _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _get_bidirectional_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return the row indices into ``inputs`` for both directions, with shape (position, direction, window)."""
    return np.stack([forward, backward[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
