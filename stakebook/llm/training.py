"""Shared training utilities for the small NumPy networks: sigmoid, weight initialisation and the Adam optimiser."""

from __future__ import annotations

import numpy as np

type Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return (scale * rng.standard_normal(shape)).astype(np.float32)


class Adam:
    """Adam with decoupled weight decay (AdamW). Updates ``weights`` in place, with one learning rate per array."""

    def __init__(
        self, weights: Weights, learning_rates: dict[str, float], decay: float
    ):
        self._weights = weights
        self._rates = learning_rates
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }

    def step(self, gradients: Weights, slowdown: float = 1.0) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6)
            )
            self._weights[name] -= (
                self._rates[name]
                * slowdown
                * (update + self._decay * self._weights[name])
            )
