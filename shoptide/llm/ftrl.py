"""Sparse multinomial logistic regression trained with follow-the-regularized-leader (FTRL).

Uses the FTRL-Proximal update from McMahan et al., "Ad click prediction: a view from the trenches"
(2013). Its L1 penalty leaves most weights at exactly zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.05, 20, 241)


class Example(NamedTuple):
    """A sparse feature vector with distinct ``indices``, and its class index."""

    indices: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL optimizer with learning rate ``alpha / (beta + gradient norm)`` and elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit and return a feature-by-class weight matrix. Examples are shuffled with a fixed seed."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices, values, label = examples[i]
                z_old, n_old = z[indices], n[indices]
                weights = self._weights(z_old, n_old)
                error = np.exp(log_softmax(values @ weights))
                error[label] -= 1
                gradient = np.outer(values, error)
                n_new = n_old + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
                z[indices], n[indices] = z_old + gradient - sigma * weights, n_new
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimizes log loss on held-out ``logits``, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one extra misclassified example.
    Otherwise a perfectly classified held-out set would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
