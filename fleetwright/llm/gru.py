"""A bidirectional GRU (gated recurrent unit) network that classifies every byte of a sequence.

A batch is a matrix of token ids with one column per sequence. Computation is vectorised over both
directions and all sequences, so Python loops over time steps only. Array axes are ordered as time
step, gate (update, reset, candidate), direction, sequence, hidden unit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding token. It closes both gates, which resets the hidden state, and is masked from scoring.
PAD = 256

_VOCAB_SIZE = PAD + 1
_CLOSED_GATE_LOGIT = -40.0


class Network(NamedTuple):
    """Network weights. ``inputs`` holds the token embeddings for each gate, including biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> Network:
        """Initialise random weights, with update gate biases spanning short to long time scales."""
        inputs = rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, units))
        inputs[0] += np.linspace(-1, 3, units)
        inputs[:2, :, PAD], inputs[2, :, PAD] = _CLOSED_GATE_LOGIT, 0
        recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        outputs = rng.normal(0, 1 / units**0.5, (2, n_classes, units))
        weights = (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        return cls(*[values.astype(np.float32) for values in weights])

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities indexed by time step, class and sequence; zero for padding."""
        return self._classify(self._run(_input_rows(tokens)), tokens)

    def loss_and_gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Compute the mean cross-entropy loss and its gradients by backpropagation through time."""
        indices, gate_cache = _input_rows(tokens), []
        states = self._run(indices, gate_cache)
        grad_logits = self._classify(states, tokens)
        valid_mask = tokens != PAD
        batch_indices = np.arange(len(labels))
        loss = -np.log(grad_logits[:, labels, batch_indices][valid_mask] + 1e-30).mean()
        grad_logits[:, labels, batch_indices] -= valid_mask
        grad_logits /= int(valid_mask.sum())
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_by_direction.swapaxes(2, 3) @ self.outputs

        grad_inputs = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_next = 0
        for t in reversed(range(len(indices))):
            (update, reset, candidate_proj), candidate = gate_cache[t]
            grad_state = grad_from_outputs[t] + grad_next
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_inputs[t, 0] = (
                grad_state * (states[t] - candidate) * update * (1 - update)
            )
            grad_inputs[t, 1] = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_inputs[t, 2] = grad_candidate
            grad_proj = grad_inputs[t].copy()
            grad_proj[2] *= reset
            grad_recurrent += states[t].swapaxes(1, 2) @ grad_proj
            grad_next = grad_state * update + (
                grad_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        return loss, Network(
            self._sum_by_symbol(indices, grad_inputs),
            grad_recurrent,
            (grad_by_direction @ states[1:]).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(self, indices: np.ndarray, gate_cache: list | None = None) -> np.ndarray:
        """Return the initial zero state and each step's state, saving gates to ``gate_cache``."""
        units = self.inputs.shape[-1]
        embeddings = self.inputs.reshape(3, -1, units)
        states = np.empty(
            (len(indices) + 1, *indices.shape[1:], units), embeddings.dtype
        )
        states[0] = 0
        for index, prev_state, state in zip(indices, states, states[1:]):
            input_proj = embeddings.take(index, axis=1)
            hidden_proj = prev_state @ self.recurrent
            gates, candidate = hidden_proj[:2], input_proj[2]
            gates += input_proj[:2]
            _sigmoid_in_place(gates)
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= gates[0]
            state += candidate
            if gate_cache is not None:
                gate_cache.append((hidden_proj, candidate))
        return states

    def _classify(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        logits_by_direction = self.outputs @ states[1:].swapaxes(2, 3)
        scores = logits_by_direction[:, 0] + logits_by_direction[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (tokens != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _sum_by_symbol(self, indices: np.ndarray, grads: np.ndarray) -> np.ndarray:
        units = self.inputs.shape[-1]
        flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
        size = self.inputs[0].size
        sums = [
            np.bincount(flat_indices, grad.ravel(), size)
            for grad in grads.swapaxes(0, 1)
        ]
        gradient = np.reshape(sums, self.inputs.shape).astype(self.inputs.dtype)
        gradient[:, :, PAD] = 0
        return gradient


def _input_rows(tokens: np.ndarray) -> np.ndarray:
    """Return the embedding table row indices for each time step and direction."""
    return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
