"""Gradient descent for the small models in this package."""

from collections.abc import Callable

import numpy as np


def fit_map_estimate(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    prior_mean: np.ndarray,
    prior_std: np.ndarray | float,
    steps: int,
) -> np.ndarray:
    """Minimise a loss, given its gradient, under a Gaussian prior using Adam with linear learning rate decay."""
    weights = prior_mean.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights) + (weights - prior_mean) / prior_std**2
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-4)
        )
        weights -= direction * prior_std * 12 / steps * (1 - step / (steps + 1))
    return weights
