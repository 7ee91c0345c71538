"""L-BFGS and Adam optimizers for training the small models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKING_STEPS = 30
RELATIVE_TOLERANCE = 1e-5

ADAM_DECAYS = (0.9, 0.99)


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    x, history = x0, deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(x)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            new_loss, new_gradient = loss_fn(x + step)
            if new_loss <= loss + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        if loss - new_loss <= RELATIVE_TOLERANCE * abs(loss):
            break
        history.append(np.array([step, new_gradient - gradient], np.float32))
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates named parameter arrays in place from stochastic gradients."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = ADAM_DECAYS
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - beta2**self._steps))
                + np.finfo(second_moment.dtype).eps
            )
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - beta1**self._steps) / denominator
            )
