"""Gradient descent helpers for the small NumPy models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class FixedScore:
    """A classifier for which there were not examples of both labels: every text gets one score."""

    score: float

    def predict(self, column: pa.Array) -> np.ndarray:
        return np.full(len(column), self.score)


class Adam:
    """Adam over a dictionary of arrays, updated in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9 ** self.steps)
            square = self.square[k] / (1 - 0.99 ** self.steps)
            self.params[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
