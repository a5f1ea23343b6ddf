"""L-BFGS minimisation (Liu and Nocedal, 1989) for smooth functions of a few thousand parameters."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 12


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-9,
    max_steps: int = 5000,
) -> np.ndarray:
    """Find the parameters that minimise `loss_fn`, which must return the loss and its gradient.

    Stops when the relative improvement or the line search step falls within `tolerance`.
    Raises ArithmeticError if it does not converge within `max_steps` iterations.
    """
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        next_loss, next_gradient = loss_fn(params + step)
        while not next_loss <= loss + 1e-4 * (gradient @ step):
            step = step / 2
            if np.abs(step).max() < tolerance:
                return params
            next_loss, next_gradient = loss_fn(params + step)
        if loss - next_loss <= tolerance * max(abs(loss), 1):
            return params + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    raise ArithmeticError(f"The fit has not converged after {max_steps} steps.")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
