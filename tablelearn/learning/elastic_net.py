"""Linear and logistic regression with an elastic-net penalty on the standardised weights.

Constant features get weight 0, and the intercept is not penalised. Passes over the data dominate
the cost, so each pass aggregates second-order statistics: a linear fit takes one pass regardless of
the iteration count, and a logistic fit takes a few. The objectives match ``pyspark.ml``.

Columns whose squares would overflow or underflow are rescaled first, so magnitudes do not matter.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.learning.linear import LABELLED_VECTOR_SQL, LinearFit, LinearModel
from tablelearn.learning.quadratic import PenalisedQuadratic
from tablelearn.operators.blocks import RowBlocks
from tablelearn.operators.moments import (
    Moments,
    compute_block_moments,
    merge_moments,
    get_moments_fan_in,
    compute_scaled_moments,
)

log = logging.getLogger(__name__)

# Maximum number of times the backtracking line search halves a Newton step.
_MAX_HALVINGS = 40
# Smaller improvements in the objective can be lost to floating-point rounding.
_MIN_MEASURABLE_IMPROVEMENT = 1e-13


class ConvergenceError(ArithmeticError):
    """Raised when the fit has not converged but the line search cannot reduce the objective."""


@dataclass(frozen=True)
class ElasticNetParams:
    """Elastic-net hyperparameters.

    Fitting stops after ``max_iterations``, if set, or once an iteration would improve the objective
    by less than ``tolerance`` times the cumulative improvement.
    """

    penalty: float = 0.3
    l1_share: float = 0.8
    has_intercept: bool = True
    max_iterations: int | None = 10
    tolerance: float = 1e-6

    @property
    def l1(self) -> float:
        """L1 regularisation strength, applied to the sum of absolute weights."""
        return self.penalty * self.l1_share

    @property
    def l2(self) -> float:
        """L2 regularisation strength, applied to half the sum of squared weights."""
        return self.penalty * (1 - self.l1_share)


def fit_linear(examples: DataFrame, width: int, net: ElasticNetParams) -> LinearFit:
    """Minimise half the mean squared error plus the penalty."""
    moments, scales = compute_scaled_moments(examples, LABELLED_VECTOR_SQL, width + 1)
    if moments is None:
        return LinearFit.without_examples(width)
    label_scale = float(scales[-1])
    fit = SquaredLoss(moments, net.has_intercept).fit(
        replace(net, penalty=net.penalty / label_scale)
    )
    model = _build_finite_model(
        fit.model.weights / scales[:-1] * label_scale, fit.model.intercept * label_scale
    )
    return replace(fit, model=model, rmse=fit.rmse * label_scale)


def fit_logistic(examples: DataFrame, width: int, net: ElasticNetParams) -> LinearFit:
    """Minimise mean log loss plus the penalty. Single-class input gives an infinite intercept."""
    with RowBlocks(examples, LABELLED_VECTOR_SQL) as blocks:
        return fit_logistic_on_blocks(blocks, width, net)


def fit_logistic_on_blocks(
    blocks: RowBlocks, width: int, net: ElasticNetParams
) -> LinearFit:
    """Like :func:`fit_logistic`, on cached ``LABELLED_VECTOR_SQL`` vectors reusable across fits."""

    def compute_moments(scales: np.ndarray | float) -> Moments:
        merged_moments = blocks.reduce(
            lambda block: compute_block_moments(block / scales),
            merge_moments,
            get_moments_fan_in(width),
        )
        return Moments.of(merged_moments)

    if not blocks.rows:
        return LinearFit.without_examples(width)
    moments = compute_moments(1.0)
    scales = moments.units
    scaled_moments = (
        compute_moments(scales) if moments.is_out_of_range.any() else moments
    )
    scaling = _Scaling.of(scaled_moments, net.has_intercept).times(scales)
    positive_rate = moments.mean[-1]
    with np.errstate(divide="ignore"):
        log_odds = (
            np.log(positive_rate) - np.log(1 - positive_rate)
            if net.has_intercept
            else 0.0
        )
    initial_point = np.append(np.zeros(len(scaling.used)), log_odds)
    iterates = [(initial_point, 0.0)]
    if math.isfinite(log_odds):
        solver = _proximal_newton(blocks, scaling, initial_point, net)
        iterates = [next(solver), *islice(solver, net.max_iterations)]
    points, history = zip(*iterates, strict=True)
    model = scaling.model(points[-1][:-1], points[-1][-1])
    return LinearFit(model, blocks.rows, len(iterates) - 1, history)


class SquaredLoss:
    """Half the mean squared error, computed from the moments of the features and label (last).

    With ``s`` for a feature's sample standard deviation and ``sy`` for the label's, a fit minimises
    and reports ``(loss + l1 * sum(|s w|) + l2 / 2 * sum((s w) ** 2) / sy) / sy ** 2``.

    Moments cannot be rescaled after aggregation. An out-of-range feature, such as a high power of a
    huge value, is dropped with a warning and recorded in the fit. An out-of-range label is an error.
    """

    def __init__(self, moments: Moments, has_intercept: bool = True) -> None:
        if moments.is_out_of_range[-1]:
            raise OverflowError(
                "the label is too large or too small to be squared; rescale it"
            )
        self._out_of_range = (
            tuple(np.flatnonzero(moments.is_out_of_range).tolist()) or None
        )
        if self._out_of_range:
            log.warning(
                "features %s cannot be squared and get weight 0", self._out_of_range
            )
        self._moments = moments
        self._scaling = _Scaling.of(moments, has_intercept)
        self._label_centre = moments.mean[-1] if has_intercept else 0.0
        self._label_spread = moments.spread[-1] or abs(moments.mean[-1]) or 1.0

        columns = np.append(self._scaling.used, -1)
        second_moments = moments.scatter[np.ix_(columns, columns)] / moments.rows
        if not has_intercept:
            second_moments += np.outer(moments.mean[columns], moments.mean[columns])
        std = np.append(self._scaling.spread, self._label_spread)
        self._products = second_moments / np.outer(std, std)

    def fit(self, net: ElasticNetParams) -> LinearFit:
        """Minimise the penalised loss, starting from zero weights."""
        gram = self._products[:-1, :-1]
        target = self._products[-1, :-1]
        label_std = self._label_spread
        quadratic = PenalisedQuadratic(
            gram, target, net.l1 / label_std, net.l2 / label_std
        )
        initial_weights = np.zeros(len(target))
        iterates = [
            initial_weights,
            *islice(
                quadratic.descend(initial_weights, net.tolerance), net.max_iterations
            ),
        ]
        history = tuple(
            float(self._products[-1, -1]) / 2 + quadratic.value(w) for w in iterates
        )
        model = self._scaling.model(iterates[-1] * label_std, self._label_centre)
        num_rows = int(self._moments.rows)
        metrics = compute_regression_metrics(model, self._moments)
        return LinearFit(
            model, num_rows, len(iterates) - 1, history, *metrics, self._out_of_range
        )


def compute_regression_metrics(
    model: LinearModel, moments: Moments
) -> tuple[float, float | None]:
    """Compute the RMSE and R-squared of ``model`` from a dataset's moments."""
    coefficients = np.append(model.weights, -1.0)
    active_moments = moments.select(coefficients != 0)
    coefficients = coefficients[coefficients != 0]
    bias = coefficients @ active_moments.mean + model.intercept
    mse = float(
        max(
            coefficients @ active_moments.scatter @ coefficients / active_moments.rows,
            0.0,
        )
        + bias**2
    )
    label_variance = float(active_moments.scatter[-1, -1] / active_moments.rows)
    return math.sqrt(mse), 1 - mse / label_variance if label_variance else None


@dataclass(frozen=True)
class _Scaling:
    """Indices, centres and standard deviations of the non-constant, in-range features."""

    width: int
    used: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, moments: Moments, has_intercept: bool) -> _Scaling:
        std = moments.spread[:-1]
        indices = np.flatnonzero((std > 0) & ~moments.is_out_of_range[:-1])
        return cls(
            len(std), indices, moments.mean[indices] * has_intercept, std[indices]
        )

    def times(self, scales: np.ndarray) -> _Scaling:
        """Return the scaling for the original features, before division by ``scales``."""
        feature_scales = scales[self.used]
        return replace(
            self,
            centre=self.centre * feature_scales,
            spread=self.spread * feature_scales,
        )

    def model(self, weights: np.ndarray, intercept: float) -> LinearModel:
        """Convert standardised coefficients to a model on the original feature scale."""
        unscaled = np.zeros(self.width)
        unscaled[self.used] += weights / self.spread
        return _build_finite_model(
            unscaled, intercept - unscaled[self.used] @ self.centre
        )


def _build_finite_model(weights: np.ndarray, intercept: float) -> LinearModel:
    if len(non_finite_indices := np.flatnonzero(~np.isfinite(weights))):
        raise OverflowError(
            f"the weights of features {non_finite_indices.tolist()} are beyond all doubles"
        )
    return LinearModel.of(weights, intercept)


def _proximal_newton(
    blocks: RowBlocks, scaling: _Scaling, point: np.ndarray, net: ElasticNetParams
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the initial and each accepted point with its objective (Lee, Sun and Saunders, 2014).

    A point holds the standardised weights followed by the intercept. Each evaluation takes one pass.
    """

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        aggregate_block = partial(
            _log_loss_sums, scaling.used, scaling.centre, scaling.spread, point
        )
        means = (
            blocks.reduce(aggregate_block, fan_in=get_moments_fan_in(len(point)))
            / blocks.rows
        )
        penalty = (
            net.l1 * np.abs(point[:-1]).sum() + net.l2 / 2 * point[:-1] @ point[:-1]
        )
        return float(means[0, 0] + penalty), means[1], means[2:]

    objective, gradient, hessian = evaluate(point)
    initial_objective = objective
    while True:
        yield point, objective
        step, predicted_decrease = _newton_step(point, gradient, hessian, net)
        if not predicted_decrease > net.tolerance * (
            initial_objective - objective + predicted_decrease
        ):
            return
        for halvings in range(_MAX_HALVINGS):
            trial_point = point + step / 2**halvings
            if (trial_result := evaluate(trial_point))[0] < objective:
                break
            if predicted_decrease < _MIN_MEASURABLE_IMPROVEMENT:
                return
        else:
            raise ConvergenceError(
                f"the fit is stuck {predicted_decrease:.3g} above its estimated minimum"
            )
        point, (objective, gradient, hessian) = trial_point, trial_result


def _newton_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, net: ElasticNetParams
) -> tuple[np.ndarray, float]:
    """Return the step minimising the penalised local quadratic model and its predicted decrease."""
    weights = point[:-1]
    cross_terms = hessian[-1, :-1]
    # The intercept is unpenalised, so eliminate it (Schur complement) and derive it from the weights.
    inv_curvature = 1 / hessian[-1, -1] if net.has_intercept else 0.0
    gram = hessian[:-1, :-1] - inv_curvature * np.outer(cross_terms, cross_terms)
    target = gram @ weights - gradient[:-1] + inv_curvature * gradient[-1] * cross_terms
    quadratic = PenalisedQuadratic(gram, target, net.l1, net.l2)
    *_, new_weights = weights, *quadratic.descend(weights, net.tolerance)
    step = np.append(
        new_weights - weights,
        -inv_curvature * (gradient[-1] + cross_terms @ (new_weights - weights)),
    )
    return (
        step,
        quadratic.value(weights)
        - quadratic.value(new_weights)
        + inv_curvature * gradient[-1] ** 2 / 2,
    )


def _log_loss_sums(
    used: np.ndarray,
    centre: np.ndarray,
    spread: np.ndarray,
    point: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Stack the block's total loss (repeated in row 0), gradient (row 1) and Hessian (rows 2+)."""
    design = np.column_stack([(block[:, used] - centre) / spread, np.ones(len(block))])
    labels, margins = block[:, -1], design @ point
    softplus = np.logaddexp(0.0, margins)
    probabilities = np.exp(margins - softplus)
    weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
    loss = np.full(len(point), softplus.sum() - labels @ margins)
    return np.vstack(
        [loss, (probabilities - labels) @ design, weighted_design.T @ weighted_design]
    )
