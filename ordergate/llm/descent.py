"""Gradient descent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lasso: np.ndarray | float = 0.0,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with a linearly decaying learning rate.

    The `lasso` (L1) penalty sets uninformative parameters to exactly 0. `floor` is a lower bound.
    """
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.9**step)) + lasso + 1e-9
        step_size = rate * (1 - (step - 1) / steps) / scale
        params -= step_size * first_moment / (1 - 0.8**step)
        params = np.sign(params) * np.maximum(np.abs(params) - step_size * lasso, 0)
        params = np.maximum(params, floor)
    return params
