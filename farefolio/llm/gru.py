"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Windows are the columns of a ``(positions, windows)`` byte array, padded with ``PAD``. Both
directions are computed together, stacked on the first axis of the weights and hidden states. The
activation is softsign, ``x / (1 + |x|)``, which is much cheaper than ``tanh``. It is rescaled to
(0, 1) for the gates.
"""

from typing import NamedTuple

import numpy as np

from farefolio.llm.training import softmax

PAD = 256
_SYMBOLS = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights, or their gradients."""

    inputs: np.ndarray  # (direction, gate, byte, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Randomly initialise a network, biasing the update gates to a range of time scales."""

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        input_weights = sample_normal(0.3, 2, 3, _SYMBOLS, hidden_size)
        input_weights[:, _UPDATE] -= np.linspace(0, 1.5, hidden_size, dtype=np.float32)
        # Force the update gate to 0 on padding, so it preserves the state and gets no gradient.
        input_weights[:, _UPDATE, PAD] = -1e18
        recurrent_weights = sample_normal(
            0.5 / hidden_size**0.5, 2, 3, hidden_size, hidden_size
        )
        return cls(
            input_weights,
            recurrent_weights,
            sample_normal(0.3, 2, num_classes, hidden_size),
            sample_normal(0, num_classes, 1),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``(positions, classes, windows)``, 0 for padding."""
        state = self._first_state(windows)
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for position, weight_indices in enumerate(_input_weight_indices(windows)):
            state = self._step(weight_indices, state)[0]
            forward_logits, backward_logits = self.outputs @ state.mT
            logits[position] += forward_logits
            logits[-1 - position] += backward_logits
        return softmax(logits, axis=1) * (windows != PAD)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        weight_indices = _input_weight_indices(windows)
        states, cache = [self._first_state(windows)], []
        for step_indices in weight_indices:
            state, *activations = self._step(step_indices, states[-1])
            states.append(state)
            cache.append(activations)
        previous_states = np.stack(states[:-1])
        next_states = np.stack(states[1:])

        directional_logits = self.outputs @ next_states.mT
        valid_mask = windows != PAD
        grad_logits = softmax(
            directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias, axis=1
        )
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= valid_mask[:, None] / valid_mask.sum()
        grad_directional_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_directional_logits.mT @ self.outputs

        grad_inputs = np.empty((len(windows), *cache[0][0].shape), grad_logits.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for position in reversed(range(len(windows))):
            (gates, recurrent_candidate), state = (
                cache[position],
                previous_states[position],
            )
            update, reset, candidate = gates.swapaxes(0, 1)
            grad_state = grad_state + grad_from_outputs[position]
            grad_gates = grad_inputs[position]
            grad_gates[:, _CANDIDATE] = (
                grad_state * update * (1 - np.abs(candidate)) ** 2
            )
            grad_gates[:, _UPDATE] = (
                grad_state * (candidate - state) * _gate_derivative(update)
            )
            grad_gates[:, _RESET] = (
                grad_gates[:, _CANDIDATE]
                * recurrent_candidate
                * _gate_derivative(reset)
            )
            grad_projection = grad_gates.copy()
            grad_projection[:, _CANDIDATE] *= reset
            grad_recurrent += state.mT[:, None] @ grad_projection
            grad_state = grad_state * (1 - update) + (
                grad_projection @ self.recurrent.mT
            ).sum(axis=1)

        grads_by_unit = grad_inputs.reshape(weight_indices.size, -1).T
        grad_input_weights = [
            np.bincount(weight_indices.ravel(), grad, 6 * _SYMBOLS)
            for grad in grads_by_unit
        ]
        return Network(
            np.stack(grad_input_weights, axis=1).reshape(self.inputs.shape),
            grad_recurrent,
            (grad_directional_logits @ next_states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _first_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def _step(
        self, weight_indices: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, gate activations and the candidate's pre-reset recurrent term."""
        gates = self.inputs.reshape(6 * _SYMBOLS, -1).take(weight_indices, axis=0)
        projection = state[:, None] @ self.recurrent
        update_reset_gates = gates[:, :_CANDIDATE]
        candidate = gates[:, _CANDIDATE]
        update_reset_gates += projection[:, :_CANDIDATE]
        _softsign(update_reset_gates)
        update_reset_gates += 1
        update_reset_gates *= 0.5
        candidate += gates[:, _RESET] * projection[:, _CANDIDATE]
        _softsign(candidate)
        next_state = candidate - state
        next_state *= gates[:, _UPDATE]
        next_state += state
        return next_state, gates, projection[:, _CANDIDATE]


def _softsign(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _input_weight_indices(windows: np.ndarray) -> np.ndarray:
    """Return the flattened input weight row index for each step, direction, gate and window."""
    table_offsets = _SYMBOLS * np.arange(6, dtype=np.int16).reshape(2, 3, 1)
    return np.stack([windows, windows[::-1]], axis=1)[:, :, None] + table_offsets
