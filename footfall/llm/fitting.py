"""L-BFGS optimisation for small models with a smooth loss."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a non-negative loss with L-BFGS until the relative improvement over ten steps falls below `tolerance`."""
    params, (loss, gradient) = initial_params, loss_and_gradient(initial_params)
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_HISTORY_SIZE)
    while gradient.any() and losses[0] - loss > tolerance * max(loss, 1e-6):
        step = _search_direction(gradient, history)
        while not (trial := loss_and_gradient(params + step))[0] <= loss + 1e-4 * (
            step @ gradient
        ):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return params
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        losses.append(loss)
        params, (loss, gradient) = params + step, trial
    return params


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
