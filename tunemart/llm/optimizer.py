"""Gradient-based optimizer used to train the small models in this package."""

import numpy as np

_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single weight array in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float | np.ndarray):
        self._weights, self._rate = weights, learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update, moving each weight against its gradient by about its learning rate."""
        self._steps += 1
        self._mean += (1 - _MEAN_MEMORY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_MEMORY) * (gradient * gradient - self._square)
        corrected_mean = self._mean / (1 - _MEAN_MEMORY**self._steps)
        denominator = np.sqrt(self._square / (1 - _SQUARE_MEMORY**self._steps)) + 1e-9
        self._weights -= self._rate * corrected_mean / denominator
