"""Fit small convex models to samples of bounded size."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def minimise_lbfgs(
    objective: Objective, x0: np.ndarray, max_steps: int = 100, tolerance: float = 1e-6
) -> np.ndarray:
    """Return the minimiser of a smooth convex function using L-BFGS.

    ``objective`` must return the function's value and gradient.
    """
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction = _lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        sample_weight: np.ndarray | float = 1.0,
    ) -> "Logistic":
        """Fit the model with an L2 (ridge) ``penalty``.

        Empty input yields a model that always predicts 0.5. Coefficients stay finite if only one class is present.
        """
        means = features.sum(axis=0, dtype=np.float64) / max(1, len(features))
        penalties = np.append(np.full(len(means), penalty), 0.01)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = (features @ params[:-1].astype(features.dtype)) + (
                params[-1] - means @ params[:-1]
            )
            loss = np.sum(
                sample_weight * (np.logaddexp(0.0, log_odds) - labels * log_odds)
            )
            errors = sample_weight * (sigmoid(log_odds) - labels)
            gradient = np.append(
                errors.astype(features.dtype) @ features - errors.sum() * means,
                errors.sum(),
            )
            return loss + penalties @ params**2 / 2, gradient + penalties * params

        solution = minimise_lbfgs(objective, np.zeros(len(penalties)))
        return cls(solution[:-1], float(solution[-1] - means @ solution[:-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return features @ self.weights + self.bias

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(self.log_odds(features))
