"""L2-regularised logistic regression and linear SVMs trained by full-batch gradient descent.

Iteration ``t`` subtracts ``step / sqrt(t) * (mean gradient + penalty * weights)``. From the second
iteration on, a fit has converged once the norm of the update is below
``TOLERANCE * max(norm(weights), 1)``. Features are not scaled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.functions.numeric import LOG_LOSS_SHIFT, MARGIN_LIMIT
from tablelearn.learning.linear import LABELLED_VECTOR_SQL, LinearFit, LinearModel
from tablelearn.operators.blocks import RowBlocks, reduce_rows

TOLERANCE = 1e-3

LossDerivative = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DescentParams:
    """Gradient descent hyperparameters: the initial step size and the L2 penalty."""

    step: float
    penalty: float


def fit_logistic(
    examples: DataFrame,
    width: int,
    param_grid: Sequence[DescentParams],
    max_iterations: int = 50,
) -> list[LinearFit]:
    """Fit one logistic model per entry in ``param_grid``, sharing each pass over the examples.

    The intercept is initialised to 1 and regularised like a weight.
    """
    initial_weights = np.append(np.zeros(width), 1.0)
    with RowBlocks(examples, "concat(features, array(1D, label))") as blocks:
        weights, iterations = _run_gradient_descent(
            blocks, _log_loss_derivative, initial_weights, param_grid, max_iterations
        )
    return [
        LinearFit(LinearModel.of(row[:-1], row[-1]), blocks.rows, int(num_iterations))
        for row, num_iterations in zip(weights, iterations, strict=True)
    ]


def fit_svm(examples: DataFrame, width: int, **params: float) -> LinearFit:
    """Fit a linear SVM with hinge loss and no intercept. See :func:`fit_svm_on_blocks`."""
    with RowBlocks(examples, LABELLED_VECTOR_SQL) as blocks:
        return fit_svm_on_blocks(blocks, width, **params)


def fit_svm_on_blocks(
    blocks: RowBlocks,
    width: int,
    step: float = 1.0,
    penalty: float = 0.01,
    max_iterations: int = 100,
) -> LinearFit:
    """Fit the SVM on cached ``LABELLED_VECTOR_SQL`` vectors, which other fits can reuse."""
    weights, iterations = _run_gradient_descent(
        blocks,
        _hinge_loss_derivative,
        np.zeros(width),
        [DescentParams(step, penalty)],
        max_iterations,
    )
    return LinearFit(LinearModel.of(weights[0]), blocks.rows, int(iterations[0]))


def compute_log_losses(
    examples: DataFrame, models: Sequence[LinearModel]
) -> tuple[int, list[float]]:
    """Return the row count and each logistic model's mean log loss, or ``(0, [])`` if empty."""
    weights = np.array([[*model.weights, model.intercept] for model in models])

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        margins = np.clip(weights @ block[:, :-1].T, -MARGIN_LIMIT, MARGIN_LIMIT)
        shifted = _sigmoid(margins) + LOG_LOSS_SHIFT
        losses = -np.log(np.where(block[:, -1] == 1, shifted, 1 - shifted))
        return np.append(losses.sum(axis=1), len(block))

    totals = reduce_rows(
        examples, "concat(features, array(1D, label))", aggregate_block
    )
    return (
        (0, [])
        if totals is None
        else (int(totals[-1]), (totals[:-1] / totals[-1]).tolist())
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def _log_loss_derivative(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return _sigmoid(margins) - labels


def _hinge_loss_derivative(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    signs = 2 * labels - 1
    return -signs * (signs * margins < 1)


def _sum_gradients(
    slope: LossDerivative, weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    features, labels = block[:, :-1], block[:, -1]
    return slope(weights @ features.T, labels) @ features


def _run_gradient_descent(
    blocks: RowBlocks,
    slope: LossDerivative,
    initial_weights: np.ndarray,
    param_grid: Sequence[DescentParams],
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of fitted weights and an iteration count for each entry in ``param_grid``."""
    step_sizes = np.array([[params.step] for params in param_grid])
    penalties = np.array([[params.penalty] for params in param_grid])
    weights = np.tile(initial_weights, (len(param_grid), 1))
    iterations = np.zeros(len(param_grid), dtype=int)
    active = np.arange(len(param_grid) if blocks.rows else 0)
    for iteration in range(1, max_iterations + 1):
        if not len(active):
            break
        active_weights = weights[active]
        gradients = (
            blocks.reduce(partial(_sum_gradients, slope, active_weights)) / blocks.rows
        )
        update = (
            step_sizes[active]
            / math.sqrt(iteration)
            * (gradients + penalties[active] * active_weights)
        )
        weights[active] = active_weights - update
        iterations[active] = iteration
        if iteration > 1:
            scale = np.maximum(np.linalg.norm(weights[active], axis=1), 1.0)
            active = active[~(np.linalg.norm(update, axis=1) < TOLERANCE * scale)]
    return weights, iterations
