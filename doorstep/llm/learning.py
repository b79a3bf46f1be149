"""Training utilities shared by the small NumPy models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with Laplace (add-one) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015); ``rate`` decays linearly to zero over ``steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to every parameter, in place."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            param -= rate * first_moment / (1 - 0.9**self._taken) / denominator
