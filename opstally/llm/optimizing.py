"""Gradient descent for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates named arrays in place.

    The learning rate decays linearly from ``rate`` to zero over ``steps`` steps.
    """

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, **gradients: np.ndarray) -> None:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            weight = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= rate * first_moment / (np.sqrt(second_moment) + 1e-6)
