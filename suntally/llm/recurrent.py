"""A bidirectional GRU (Cho et al., 2014) that classifies each byte in a batch of windows.

Batches have shape [position, window], and each time step is vectorised across all windows.
"""

from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8. It pads short windows and leaves the hidden state unchanged.
PADDING = 0xFF
RESET, KEEP, CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU parameters.

    Axis 0 is the direction for all fields except ``bias``. Axis 1 of ``embedding`` and ``recurrent`` is the gate.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_hidden: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "Network":
        embedding = rng.normal(0, 0.3, (2, 3, 256, n_hidden))
        embedding[:, KEEP] += np.linspace(-1, 2, n_hidden)
        embedding[:, KEEP, PADDING] = 1000
        recurrent = rng.normal(0, n_hidden**-0.5, (2, 3, n_hidden, n_hidden))
        output = rng.normal(0, n_hidden**-0.5, (2, n_labels, n_hidden))
        return cls(
            *(
                param.astype(dtype)
                for param in (embedding, recurrent, output, np.zeros((n_labels, 1)))
            )
        )

    def probabilities(
        self, windows: np.ndarray, tapes: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return label probabilities with shape [position, label, window].

        If given, ``tapes`` records the activations of each direction and time step for backpropagation.
        """
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction in range(2):
            state = np.zeros((windows.shape[1], self.output.shape[2]), self.bias.dtype)
            for position in _positions(windows, direction):
                gates = self.embedding[direction].take(windows[position], axis=1)
                hidden_proj = state @ self.recurrent[direction]
                gates[:CANDIDATE] += hidden_proj[:CANDIDATE]
                _sigmoid_in_place(gates[:CANDIDATE])
                gates[CANDIDATE] += gates[RESET] * hidden_proj[CANDIDATE]
                candidate = np.tanh(gates[CANDIDATE], out=gates[CANDIDATE])
                prev_state, state = state, state - candidate
                state *= gates[KEEP]
                state += candidate
                logits[position] += self.output[direction] @ state.T
                if tapes:
                    tapes[direction].append(
                        (position, prev_state, gates, hidden_proj[CANDIDATE], state)
                    )
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        tapes: tuple[list, list] = ([], [])
        grad_logits = self.probabilities(windows, tapes)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows != PADDING
        grad_logits *= valid_mask[:, None] / valid_mask.sum()
        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
        one_hot = np.eye(256, dtype=grad_logits.dtype)[windows.ravel()]
        for direction, tape in enumerate(tapes):
            grad_inputs = np.empty(
                (3, *windows.shape, self.output.shape[2]), grad_logits.dtype
            )
            recurrent_transposed = np.ascontiguousarray(
                self.recurrent[direction].transpose(0, 2, 1)
            )
            grad_state = 0
            for (
                position,
                prev_state,
                (reset, keep, candidate),
                hidden_proj,
                state,
            ) in reversed(tape):
                grads.output[direction] += grad_logits[position] @ state
                grad_state = (
                    grad_state + grad_logits[position].T @ self.output[direction]
                )
                grad_gates = grad_inputs[:, position]
                grad_gates[CANDIDATE] = (
                    grad_state * (1 - keep) * (1 - candidate * candidate)
                )
                grad_gates[KEEP] = (
                    grad_state * (prev_state - candidate) * keep * (1 - keep)
                )
                grad_gates[RESET] = (
                    grad_gates[CANDIDATE] * hidden_proj * reset * (1 - reset)
                )
                grad_hidden_proj = grad_gates.copy()
                grad_hidden_proj[CANDIDATE] *= reset
                grads.recurrent[direction] += prev_state.T @ grad_hidden_proj
                grad_state = grad_state * keep + (
                    grad_hidden_proj @ recurrent_transposed
                ).sum(axis=0)
            grads.embedding[direction] = one_hot.T @ grad_inputs.reshape(
                3, windows.size, -1
            )
        return grads


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with the global gradient norm clipped to 1."""

    def __init__(self, network: Network):
        self.network, self.steps = network, 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in network
        ]

    def step(self, gradients: Network, learning_rate: float) -> None:
        self.steps += 1
        clip_divisor = max(
            1.0, sum(float((grad * grad).sum()) for grad in gradients) ** 0.5
        )
        for param, gradient, (mean, mean_sq) in zip(
            self.network, gradients, self.moments
        ):
            mean += 0.1 * (gradient / clip_divisor - mean)
            mean_sq += 0.01 * ((gradient / clip_divisor) ** 2 - mean_sq)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**self.steps)
                / (np.sqrt(mean_sq / (1 - 0.99**self.steps)) + 1e-8)
            )


def _positions(windows: np.ndarray, direction: int) -> range:
    return range(len(windows))[:: -1 if direction else 1]


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
