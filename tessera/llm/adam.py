"""Gradient steps for the small numpy models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def fit(weights: Weights, gradient: Callable[[int], Weights], steps: int, rate: float) -> Weights:
    """Adam: ``gradient(step)`` is the loss's gradient at the current ``weights``, which change in
    place; the rate falls to zero over the steps."""
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(steps):
        for k, g in gradient(step).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            size = np.sqrt(square[k] / (1 - 0.999 ** (step + 1))) + 1e-8
            weights[k] -= (rate * (1 - step / steps) * mean[k] / (1 - 0.9 ** (step + 1)) / size).astype(weights[k].dtype)
    return weights
