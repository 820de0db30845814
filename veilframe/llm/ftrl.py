"""Follow-the-regularised-leader (FTRL-Proximal) for sparse linear models with an elastic-net penalty."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights of ``features`` x ``outputs``; those whose evidence stays below ``l1`` are exactly zero."""

    def __init__(self, features: int, outputs: int, alpha: float, l1: float, l2: float, beta: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((features, outputs)), np.zeros((features, outputs))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def update(self, at: np.ndarray, values: np.ndarray, error: np.ndarray) -> None:
        """One example: its distinct features, their values, and the loss's gradient by each output."""
        gradient = values[:, None] * error
        n = self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * self.weights(at)
        self.n[at] = grown
