"""A sparse linear softmax classifier trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Per-coordinate FTRL-proximal updates with elastic-net penalties.

    The L1 part keeps weights at exactly zero until their accumulated gradient
    outweighs it, so most features drop out; the L2 part shrinks the others.
    """

    def __init__(self, features: int, classes: int, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros((features, classes))
        self.n = np.zeros((features, classes))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((1.0 + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, target: np.ndarray) -> None:
        """One example: feature positions, their values, and the wanted class probabilities."""
        weights = self.weights(at)
        gradient = np.outer(values, softmax(values @ weights) - target)
        squared = gradient * gradient
        before = self.n[at]
        self.z[at] += gradient - (np.sqrt(before + squared) - np.sqrt(before)) / self.rate * weights
        self.n[at] = before + squared


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are likeliest."""
    if len(labels) == 0:
        return 1.0
    grid = np.exp(np.linspace(np.log(0.05), np.log(20.0), 121))
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
