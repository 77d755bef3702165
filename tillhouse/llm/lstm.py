"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated into one array. Time step t processes element t of every sequence that is
long enough, so no padding is needed and a very long sequence adds no work for the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class BiLstm:
    """An embedding layer, forward and backward LSTMs, and an output layer over all three.

    The first axis of the LSTM weights is the direction, so both directions are computed together.
    """

    weights: Weights

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        def init_normal(*shape: int, scale: float = hidden_size**-0.5) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            {
                "embedding": init_normal(input_size, hidden_size, scale=0.02),
                "input": init_normal(2, hidden_size, 4 * hidden_size),
                "recurrent": init_normal(2, hidden_size, 4 * hidden_size),
                "gate_bias": init_normal(2, 1, 4 * hidden_size, scale=0.02),
                "output": init_normal(3, hidden_size, 1),
            }
        )

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["embedding"])

    def log_odds(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._output(self._read(embeddings, lengths))

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute mean cross-entropy gradients by backpropagation through time.

        NaN labels contribute no gradient.
        """
        weights, cache = self.weights, []
        embeddings = self.embed(features)
        layers = self._read(embeddings, lengths, cache)
        d_logits = np.nan_to_num(_sigmoid(self._output(layers)) - labels)[
            :, None
        ] / len(labels)

        grads = {name: np.zeros_like(value) for name, value in weights.items()}
        grads["output"] = layers.mT @ d_logits
        d_layers = d_logits * weights["output"].mT
        d_hidden, d_cell = np.zeros(
            (2, 2, len(lengths), embeddings.shape[1]), embeddings.dtype
        )
        for indices, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(
            cache
        ):
            num_active = indices.shape[1]
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_out = d_hidden[:, :num_active] + d_layers[_DIRECTIONS, indices]
            d_state = d_cell[:, :num_active] + d_out * output_gate * (1 - tanh_cell**2)
            d_gates = np.dstack(
                [d_state * candidate, d_state * prev_cell, d_out * tanh_cell]
            )
            d_candidate = d_state * input_gate
            d_preact = np.dstack(
                [d_gates * gates * (1 - gates), d_candidate * (1 - candidate**2)]
            )
            grads["input"] += embeddings[indices].mT @ d_preact
            grads["recurrent"] += prev_hidden.mT @ d_preact
            grads["gate_bias"] += d_preact.sum(axis=1, keepdims=True)
            for direction_indices, d_input in zip(
                indices, d_preact @ weights["input"].mT
            ):
                d_layers[2, direction_indices] += d_input
            d_hidden[:, :num_active] = d_preact @ weights["recurrent"].mT
            d_cell[:, :num_active] = d_state * forget_gate
        grads["embedding"] = features.T @ (d_layers[2] * (1 - embeddings**2))
        return grads

    def _read(
        self, embeddings: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ):
        """Return the forward hidden state, backward hidden state and embedding of each element."""
        weights = self.weights
        hidden_size = embeddings.shape[1]
        layers = np.stack([embeddings] * 3)
        hidden = cell = np.zeros((2, len(lengths), hidden_size), embeddings.dtype)
        for indices in _steps(lengths):
            prev_hidden = hidden[:, : indices.shape[1]]
            prev_cell = cell[:, : indices.shape[1]]
            preact = (
                embeddings[indices] @ weights["input"]
                + prev_hidden @ weights["recurrent"]
            )
            preact += weights["gate_bias"]
            gates = _sigmoid(preact[..., : 3 * hidden_size])
            candidate = np.tanh(preact[..., 3 * hidden_size :])
            cell = (
                gates[..., :hidden_size] * candidate
                + gates[..., hidden_size : 2 * hidden_size] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            layers[_DIRECTIONS, indices] = hidden = (
                gates[..., 2 * hidden_size :] * tanh_cell
            )
            if cache is not None:
                cache.append(
                    (indices, prev_hidden, prev_cell, gates, candidate, tanh_cell)
                )
        return layers

    def _output(self, layers: np.ndarray) -> np.ndarray:
        return (layers @ self.weights["output"]).sum(axis=0)[:, 0]


_DIRECTIONS = np.array([[0], [1]])


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward element indices for each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    start_indices = np.stack([offsets[order], offsets[order + 1] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, num_active in enumerate(active_counts):
        yield start_indices[:, :num_active] + [[step], [-step]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, betas: Sequence[float] = (0.9, 0.99)):
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        lr *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += (1 - beta1) * (gradient - self._means[name])
            self._squares[name] += (1 - beta2) * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-7)
            )
