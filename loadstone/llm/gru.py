"""A bidirectional gated recurrent unit (GRU) network for per-byte classification (Cho et al., 2014).

Input text is passed as ``windows``, a byte matrix with one column per window, padded with ``PADDING``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It forces the update gate to zero, leaving the hidden state unchanged.
PADDING = 0xFF

_DIRECTIONS = (slice(None), slice(None, None, -1))
_RESET, _UPDATE, _CANDIDATE = range(3)


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights, indexed by direction, then by gate and byte (inputs), gate and unit (recurrent) or class (outputs)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(cls, n_classes: int, width: int, rng: np.random.Generator) -> ByteGru:
        inputs = rng.normal(0, 0.1, (2, 3, 256, width))
        inputs[:, _UPDATE] -= np.linspace(0, 1.5, width)
        inputs[:, _UPDATE, PADDING] = -1000
        recurrent = rng.normal(0, 0.5 / np.sqrt(width), (2, 3, width, width))
        outputs = rng.normal(0, 0.1, (2, n_classes, width))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by class, position and window."""
        return self._classify(
            windows, [self._run(windows, direction) for direction in (0, 1)]
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate through time the mean per-byte cross-entropy, using each window's label as the target."""
        passes = [list(self._run(windows, direction)) for direction in (0, 1)]
        grad_logits = self._classify(windows, passes)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= (windows != PADDING) / np.count_nonzero(windows != PADDING)
        direction_grads = [
            self._backpropagate(
                direction, windows[order], passes[direction], grad_logits[:, order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return ByteGru(*map(np.stack, zip(*direction_grads)))

    def _run(self, windows: np.ndarray, direction: int) -> Iterator[_StepState]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
        for byte_values in windows[_DIRECTIONS[direction]]:
            gates = inputs.take(byte_values, axis=1)
            hidden_proj = state @ recurrent
            # Express the sigmoid in terms of tanh, which NumPy computes faster than exp.
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= gates[_UPDATE]
            next_state += state
            yield _StepState(state, gates, hidden_proj[_CANDIDATE], next_state)
            state = next_state

    def _classify(
        self, windows: np.ndarray, passes: Sequence[Iterator[_StepState]]
    ) -> np.ndarray:
        scores = np.zeros((self.outputs.shape[1], *windows.shape), self.outputs.dtype)
        for outputs, order, steps in zip(self.outputs, _DIRECTIONS, passes):
            for position, step in zip(range(len(windows))[order], steps):
                scores[:, position] += outputs @ step.after.T
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        steps: list[_StepState],
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        recurrent = self.recurrent[direction]
        outputs = self.outputs[direction]
        grad_recurrent = np.zeros_like(recurrent)
        grad_outputs = np.zeros_like(outputs)
        grad_gates = np.empty((3, *windows.shape, recurrent.shape[-1]), recurrent.dtype)
        grad_state = 0
        for position, (
            prev_state,
            (reset, update, candidate),
            hidden_proj,
            next_state,
        ) in reversed(list(enumerate(steps))):
            grad_outputs += grad_logits[:, position] @ next_state
            grad_state = grad_state + grad_logits[:, position].T @ outputs
            grad_step = grad_gates[:, position]
            grad_step[_CANDIDATE] = grad_state * update * (1 - candidate**2)
            grad_step[_UPDATE] = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_step[_RESET] = (
                grad_step[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_hidden_proj = grad_step.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent.transpose(0, 2, 1)
            ).sum(axis=0)
        one_hot_bytes = (
            windows.ravel() == np.arange(256, dtype=np.uint8)[:, None]
        ).astype(recurrent.dtype)
        return (
            one_hot_bytes @ grad_gates.reshape(3, windows.size, -1),
            grad_recurrent,
            grad_outputs,
        )


def train(
    network: ByteGru,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    learning_rate: float = 0.03,
) -> None:
    """Run one Adam step per (windows, labels) batch, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in enumerate(batches, start=1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, network.gradient(windows, labels), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
