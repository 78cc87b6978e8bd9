"""Softmax and the Adam optimizer, shared by the two text classifiers."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameters in place.

    The learning rate decays linearly to zero over ``steps`` steps.
    """

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-12)
