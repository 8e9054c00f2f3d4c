"""Active-set solver for a quadratic objective in the model weights with L1 and L2 penalties."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# An iteration at most adds this many features or doubles the active set, which keeps solves small.
_MIN_CHOICES = 16


@dataclass(frozen=True)
class PenalisedQuadratic:
    """The objective ``w.gram.w / 2 - target.w + l1 * sum(|w|) + l2 / 2 * sum(w ** 2)``."""

    gram: np.ndarray
    target: np.ndarray
    l1: float
    l2: float

    def value(self, weights: np.ndarray) -> float:
        """Evaluate the objective at ``weights``."""
        smooth_term = (
            weights @ (self.l2 * weights - self.target - self._pull(weights)) / 2
        )
        return float(smooth_term + self.l1 * np.abs(weights).sum())

    def descend(self, weights: np.ndarray, tolerance: float) -> Iterator[np.ndarray]:
        """Yield the weights after each iteration until convergence.

        Stops when the loss decreases by at most ``tolerance`` times the total decrease so far.

        Without an L1 penalty one linear solve is enough. Otherwise each iteration selects the
        active set and its signs by greedy coordinate descent, then solves for the active weights
        jointly to handle correlated features.
        """
        initial_loss = current_loss = self.value(weights)
        while True:
            if self.l1:
                weights = self._settle(self._choose(weights))
            else:
                weights = np.linalg.solve(self._with_ridge(self.gram), self.target)
            new_loss = self.value(weights)
            if not current_loss - new_loss > tolerance * abs(initial_loss - new_loss):
                return
            current_loss = new_loss
            yield weights
            if not self.l1:
                return

    def _pull(self, weights: np.ndarray) -> np.ndarray:
        """Return the negative gradient of the unpenalised objective."""
        active = np.flatnonzero(weights)
        return self.target - weights[active] @ self.gram[active]

    def _choose(self, initial_weights: np.ndarray) -> np.ndarray:
        """Run greedy coordinate descent, optimising the highest-gain weight at each step."""
        weights = initial_weights.copy()
        neg_gradient = self._pull(initial_weights)
        gram_diag = np.diag(self.gram).copy()
        for _ in range(
            min(len(weights), max(_MIN_CHOICES, np.count_nonzero(initial_weights)))
        ):
            rho = neg_gradient + gram_diag * weights
            steps = (rho - np.clip(rho, -self.l1, self.l1)) / (
                gram_diag + self.l2
            ) - weights
            feature = np.argmax(steps * steps * gram_diag)
            weights[feature] += steps[feature]
            neg_gradient -= steps[feature] * self.gram[feature]
        return weights

    def _settle(self, initial_weights: np.ndarray) -> np.ndarray:
        """Minimise over the active set with signs fixed, dropping any weights that reach 0."""
        weights = initial_weights.copy()
        while len(active := np.flatnonzero(weights)):
            current = weights[active]
            hessian = self._with_ridge(self.gram[np.ix_(active, active)])
            optimum = np.linalg.solve(
                hessian, self.target[active] - self.l1 * np.sign(current)
            )
            blocking = np.argmin(optimum / current)
            if not optimum[blocking] / current[blocking] < 0:
                weights[active] = optimum
                break
            weights[active] += (
                (optimum - current)
                * current[blocking]
                / (current[blocking] - optimum[blocking])
            )
            weights[active[blocking]] = 0.0
        return weights

    def _with_ridge(self, gram: np.ndarray) -> np.ndarray:
        """Add the L2 penalty to the diagonal, plus jitter in case features are collinear."""
        return gram + np.diag(self.l2 + 1e-12 * np.diag(gram))
