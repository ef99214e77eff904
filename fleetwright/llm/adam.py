"""The Adam optimiser (Kingma and Ba, 2015), for the small models that are trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates a list of parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to the parameters."""
        self.steps += 1
        step_size = (
            learning_rate
            * (1 - _SQUARE_DECAY**self.steps) ** 0.5
            / (1 - _MEAN_DECAY**self.steps)
        )
        moments = zip(self.means, self.squares)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, moments
        ):
            exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + _EPSILON)
