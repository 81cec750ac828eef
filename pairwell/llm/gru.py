"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Arrays have shape (gate, direction, window, unit), so one time step in both directions over a batch of windows takes
a few contiguous NumPy operations. The gate order is update, reset, candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol. Its embedding is fixed at zero, so a zero hidden state stays zero and other positions are unaffected.
PADDING = 256
N_SYMBOLS = 257


class Network(NamedTuple):
    """GRU weights. ``inputs`` holds one embedding per symbol and direction, with the gate biases folded in."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> "Network":
        """Initialize a network with small random weights."""
        inputs = rng.normal(0, 0.1, (3, 2 * N_SYMBOLS, n_units))
        inputs[:, PADDING::N_SYMBOLS] = 0
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
        outputs = rng.normal(0, 1 / np.sqrt(n_units), (2, n_labels, n_units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window) for symbols of shape (position, window)."""
        scores = np.stack(
            [self.outputs @ step.state.swapaxes(1, 2) for step in self._steps(windows)]
        )
        return self._softmax(scores)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy over non-padding positions by backpropagation through time."""
        steps = list(self._steps(windows))
        states = np.stack([step.state for step in steps])
        d_logits = self._softmax(self.outputs @ states.swapaxes(2, 3))
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (windows != PADDING)[:, None] / np.count_nonzero(windows != PADDING)
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_logits.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            prev_state, (update, reset), candidate_hidden_proj, candidate, _ = steps[t]
            d_state = d_state + d_output_states[t]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * 2 * reset * (1 - reset)
            d_gates[t] = d_hidden_proj = np.stack([d_update, d_reset, d_candidate])
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        symbols = _bidirectional_indices(windows).ravel()
        d_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            d_inputs[gate, :, unit] = np.bincount(
                symbols, d_gates[:, gate, ..., unit].ravel(), 2 * N_SYMBOLS
            )
        d_inputs[:, PADDING::N_SYMBOLS] = 0
        return Network(
            d_inputs,
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator["_Step"]:
        state = np.zeros(
            (2, windows.shape[1], self.recurrent.shape[-1]), self.recurrent.dtype
        )
        for symbols in _bidirectional_indices(windows):
            input_proj = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates = np.tanh(input_proj[:2] + hidden_proj[:2]) * 0.5 + 0.5
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            prev_state = state
            state = state + gates[0] * (candidate - state)
            yield _Step(prev_state, gates, hidden_proj[2], candidate, state)

    def _softmax(self, scores: np.ndarray) -> np.ndarray:
        """Sum the scores of both directions and apply softmax over the labels.

        ``scores`` has shape (step, direction, label, window), with the backward direction in reverse position order.
        """
        logits = scores[:, 0] + scores[::-1, 1] + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs``, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + N_SYMBOLS], axis=1).astype(np.intp)
