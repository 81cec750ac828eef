"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

Arrays = Sequence[np.ndarray]


def minimize_with_adam(
    weights: Arrays,
    gradient_fn: Callable[[], Arrays],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Optimize ``weights`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly to zero over the second half of training.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / n_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, grad in zip(
            weights, first_moments, second_moments, gradient_fn()
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
