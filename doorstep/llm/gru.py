"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Sequences are batched as the columns of a matrix, so each time step is a few array operations. Gates
use softsign, ``x / (1 + |x|)``, which NumPy computes several times faster than the logistic function.
"""

from dataclasses import dataclass

import numpy as np

# Padding token for positions past the end of a sequence; it leaves the hidden state unchanged.
PAD = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1e30


def _apply_activation(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


@dataclass(frozen=True)
class Direction:
    """One GRU layer, with byte embeddings and a recurrent matrix for each gate and the candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray

    @classmethod
    def initial(cls, hidden: int, rng: np.random.Generator, dtype: type) -> "Direction":
        """Initialise random weights, biasing the update gate so units forget at different rates."""
        inputs = rng.normal(0, 0.1, (3, PAD + 1, hidden))
        inputs[_UPDATE] += np.linspace(2, -6, hidden)
        inputs[_UPDATE, PAD] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, hidden**-0.5, (3, hidden, hidden))
        return cls(inputs.astype(dtype), recurrent.astype(dtype))

    def run(self, tokens: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden state after each step, caching activations for ``gradients``."""
        states = np.zeros(
            (len(tokens) + 1, tokens.shape[1], self.inputs.shape[2]), self.inputs.dtype
        )
        for step, step_tokens in enumerate(tokens):
            state = states[step]
            embedded = self.inputs.take(step_tokens, axis=1)
            gates = embedded[:_CANDIDATE]
            candidate = embedded[_CANDIDATE]
            gates += state @ self.recurrent[:_CANDIDATE]
            gates = _apply_activation(gates)
            gates += 1
            gates *= 0.5
            candidate += (gates[_RESET] * state) @ self.recurrent[_CANDIDATE]
            candidate = _apply_activation(candidate)
            np.add(state, gates[_UPDATE] * (candidate - state), out=states[step + 1])
            if cache is not None:
                cache.append((state, gates, candidate))
        return states[1:]

    def gradients(
        self, tokens: np.ndarray, cache: list, grad_states: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time and return the input and recurrent weight gradients."""
        grad_embedded = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_carry = 0
        recurrent_t = self.recurrent.transpose(0, 2, 1)
        for step in reversed(range(len(tokens))):
            (state, gates, candidate), grad_state = (
                cache[step],
                grad_states[step] + grad_carry,
            )
            grad_candidate = grad_state * gates[_UPDATE] * (1 - np.abs(candidate)) ** 2
            grad_gated_state = grad_candidate @ recurrent_t[_CANDIDATE]
            grad_gates = np.stack(
                [grad_state * (candidate - state), grad_gated_state * state]
            )
            grad_gates *= (1 - np.abs(2 * gates - 1)) ** 2 / 2
            grad_recurrent[:_CANDIDATE] += state.T @ grad_gates
            grad_recurrent[_CANDIDATE] += (gates[_RESET] * state).T @ grad_candidate
            grad_embedded[:_CANDIDATE, step], grad_embedded[_CANDIDATE, step] = (
                grad_gates,
                grad_candidate,
            )
            grad_carry = (
                grad_state * (1 - gates[_UPDATE]) + grad_gated_state * gates[_RESET]
            )
            grad_carry += (grad_gates @ recurrent_t[:_CANDIDATE]).sum(axis=0)
        hidden = grad_states.shape[2]
        flat_indices = (
            tokens.reshape(-1, 1).astype(np.int64) * hidden + np.arange(hidden)
        ).ravel()
        grad_inputs = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in grad_embedded
        ]
        return [np.reshape(grad_inputs, self.inputs.shape), grad_recurrent]


@dataclass(frozen=True)
class ByteLabeller:
    """Forward and backward GRU layers with a softmax output layer over their hidden states."""

    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls,
        hidden: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteLabeller":
        """Create an untrained network with ``hidden`` units in each direction."""
        directions = (Direction.initial(hidden, rng, dtype) for _ in range(2))
        output = rng.normal(0, hidden**-0.5, (2, n_labels, hidden)).astype(dtype)
        return cls(*directions, output, np.zeros((n_labels, 1), dtype))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as the result of ``gradients``."""
        layers = self.forward, self.backward
        return [
            *(
                weights
                for layer in layers
                for weights in (layer.inputs, layer.recurrent)
            ),
            self.output,
            self.bias,
        ]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (labels, steps, batch) for (steps, batch) ``tokens``."""
        return self._softmax(self._states(tokens)).reshape(-1, *tokens.shape)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-byte log loss, given one label per sequence."""
        caches, mask = ([], []), tokens != PAD
        states = self._states(tokens, caches)
        grad_logits = self._softmax(states).reshape(-1, *tokens.shape)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits = (grad_logits * mask / int(mask.sum())).reshape(
            len(grad_logits), -1
        )
        grad_forward, grad_backward = (
            (grad_logits.T @ weights).reshape(*tokens.shape, -1)
            for weights in self.output
        )
        return [
            *self.forward.gradients(tokens, caches[0], grad_forward),
            *self.backward.gradients(tokens[::-1], caches[1], grad_backward[::-1]),
            np.stack([grad_logits @ layer_states for layer_states in states]),
            grad_logits.sum(axis=1, keepdims=True),
        ]

    def _states(
        self, tokens: np.ndarray, caches: tuple = (None, None)
    ) -> list[np.ndarray]:
        forward_states = self.forward.run(tokens, caches[0])
        backward_states = self.backward.run(tokens[::-1], caches[1])[::-1]
        return [
            states.reshape(tokens.size, -1)
            for states in (forward_states, backward_states)
        ]

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        logits = self.output[0] @ states[0].T
        logits += self.output[1] @ states[1].T
        logits += self.bias
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits
