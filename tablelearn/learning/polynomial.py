"""Polynomial feature expansion and cross-validated polynomial regression.

Monomials are ordered by the exponent of the last feature, then of the one before it, and so on:
``x, x^2, y, xy, y^2`` for two features and degree 2. There is no constant monomial.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain, combinations_with_replacement
from statistics import fmean

import numpy as np
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame

from tablelearn.learning.elastic_net import (
    ElasticNetParams,
    SquaredLoss,
    compute_regression_metrics,
)
from tablelearn.learning.linear import LinearFit, LinearModel
from tablelearn.operators.blocks import map_vectors, reduce_rows
from tablelearn.operators.moments import (
    Moments,
    compute_block_moments,
    merge_grouped_moments,
    merge_moments,
    get_moments_fan_in,
)
from tablelearn.operators.sampling import with_fold

# Approximate limit on the monomial values materialised at once, regardless of block size.
_MAX_EXPANDED_CELLS = 1 << 21


def monomial_count(num_features: int, degree: int) -> int:
    """Return the number of monomials of degree 1 to ``degree`` in ``num_features`` features."""
    return math.comb(num_features + degree, degree) - 1


def with_monomials(examples: DataFrame, degree: int) -> DataFrame:
    """Add ``monomials``, an array of the polynomial expansion of ``features`` up to ``degree``."""
    expansion = PolynomialExpansion(
        degree=degree, inputCol="_vector", outputCol="_expanded"
    )
    expanded_df = expansion.transform(
        examples.withColumn("_vector", array_to_vector("features"))
    )
    return expanded_df.withColumn("monomials", vector_to_array("_expanded")).drop(
        "_vector", "_expanded"
    )


def polynomial_value(model: LinearModel, degree: int) -> Column:
    """Return the model's margin on the monomials of ``features`` up to ``degree``."""
    polynomial = partial(
        _evaluate_polynomial, degree, np.array(model.weights), model.intercept
    )
    return map_vectors("features", polynomial)[0]


@dataclass(frozen=True)
class Candidate:
    """Hyperparameters for an elastic-net regression on all monomials up to ``degree``."""

    degree: int
    net: ElasticNetParams


@dataclass(frozen=True)
class CrossValidation:
    """The mean RMSE of every candidate, and the best candidate refitted on all examples.

    The mean RMSE is ``None`` if there are too few examples to hold out a validation fold.
    """

    mean_rmse: dict[Candidate, float | None]
    best: Candidate
    fit: LinearFit

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the refitted model's ``prediction``."""
        return examples.withColumn(
            "prediction", polynomial_value(self.fit.model, self.best.degree)
        )


def cross_validate(
    examples: DataFrame,
    num_features: int,
    key: str,
    candidates: Sequence[Candidate],
    folds: int = 5,
    seed: int = 0,
) -> CrossValidation:
    """Assign folds by ``key``, evaluate every candidate on each fold, and refit the best.

    A single pass collects per-fold moments at the highest degree. Lower degrees use a subset of
    these, training moments are merged from the folds, and validation RMSE uses a quadratic form.
    """
    max_degree = max(candidate.degree for candidate in candidates)
    folds_df = with_fold(examples.select(key, "features", "label"), key, folds, seed)
    num_columns = monomial_count(num_features, max_degree) + 1
    # Each task returns a large moment matrix per fold. If the rows are smaller, shuffle them first.
    if (
        folds_df.count() * num_features
        < folds_df.rdd.getNumPartitions() * folds * num_columns**2
    ):
        folds_df = folds_df.repartitionByRange("fold", key)
    moments_by_fold = reduce_rows(
        folds_df,
        "concat(features, array(label, fold))",
        partial(_moments_by_fold, max_degree),
        merge_grouped_moments,
        get_moments_fan_in(num_columns, folds),
    )
    if moments_by_fold is None:
        empty_fit = LinearFit.without_examples(
            monomial_count(num_features, candidates[0].degree)
        )
        return CrossValidation(dict.fromkeys(candidates), candidates[0], empty_fit)

    fold_moments = [moments_by_fold[fold] for fold in sorted(moments_by_fold)]
    # The degree of each column of the moments. The label counts as 0, so it is always kept.
    degrees = np.array([*map(len, _list_monomials(num_features, max_degree)), 0])
    mean_rmse, best = dict.fromkeys(candidates), candidates[0]
    if len(fold_moments) > 1:
        fold_rmses = [
            _held_out_rmse(fold_moments, fold, degrees, candidates)
            for fold in range(len(fold_moments))
        ]
        mean_rmse = {
            candidate: fmean(rmse[candidate] for rmse in fold_rmses)
            for candidate in candidates
        }
        best = min(
            candidates,
            key=lambda candidate: (
                math.isnan(mean_rmse[candidate]),
                mean_rmse[candidate],
            ),
        )
    total_moments = Moments.of(reduce(merge_moments, fold_moments)).select(
        degrees <= best.degree
    )
    refit = SquaredLoss(total_moments, best.net.has_intercept).fit(best.net)
    return CrossValidation(mean_rmse, best, refit)


def _held_out_rmse(
    fold_moments: list[tuple],
    fold: int,
    degrees: np.ndarray,
    candidates: Sequence[Candidate],
) -> dict[Candidate, float]:
    """Return each candidate's RMSE on ``fold`` after training on the remaining folds."""
    train = Moments.of(
        reduce(merge_moments, fold_moments[:fold] + fold_moments[fold + 1 :])
    )
    test = Moments.of(fold_moments[fold])

    @cache
    def get_loss(degree: int, has_intercept: bool) -> SquaredLoss:
        return SquaredLoss(train.select(degrees <= degree), has_intercept)

    def compute_rmse(degree: int, params: ElasticNetParams) -> float:
        model = get_loss(degree, params.has_intercept).fit(params).model
        return compute_regression_metrics(model, test.select(degrees <= degree))[0]

    return {
        candidate: compute_rmse(candidate.degree, candidate.net)
        for candidate in candidates
    }


def _moments_by_fold(degree: int, block: np.ndarray) -> dict[int, tuple]:
    def compute_chunk_moments(rows: np.ndarray) -> tuple:
        return compute_block_moments(
            np.vstack([_expand_monomials(rows[:, :-2], degree), rows[:, -2]]).T
        )

    moments = {}
    for fold in np.unique(block[:, -1]):
        chunks = _split_block(
            block[block[:, -1] == fold], monomial_count(block.shape[1] - 2, degree)
        )
        moments[int(fold)] = reduce(merge_moments, map(compute_chunk_moments, chunks))
    return moments


def _evaluate_polynomial(
    degree: int, weights: np.ndarray, intercept: float, block: np.ndarray
) -> np.ndarray:
    """Evaluate the polynomial for each row and return a single-column matrix.

    Zero-weight monomials are skipped, even if they overflowed. Terms are added one at a time, so
    identical rows get identical values regardless of their position in a block.
    """

    def evaluate_chunk(rows: np.ndarray) -> np.ndarray:
        monomials = _expand_monomials(rows, degree)
        terms = (weights[index] * monomials[index] for index in np.flatnonzero(weights))
        return sum(terms, np.full(len(rows), intercept))

    chunks = _split_block(block, monomial_count(block.shape[1], degree))
    return np.concatenate([*map(evaluate_chunk, chunks)])[:, None]


def _split_block(block: np.ndarray, num_monomials: int) -> list[np.ndarray]:
    """Split a non-empty block into chunks of rows that are small enough to expand."""
    return np.array_split(
        block, min(len(block) * num_monomials // _MAX_EXPANDED_CELLS + 1, len(block))
    )


def _list_monomials(num_features: int, degree: int) -> list[tuple[int, ...]]:
    """List monomials as descending tuples of feature indices, which sort into expansion order."""
    features = range(num_features - 1, -1, -1)
    by_degree = (
        combinations_with_replacement(features, size + 1) for size in range(degree)
    )
    return sorted(chain.from_iterable(by_degree))


def _expand_monomials(block: np.ndarray, degree: int) -> np.ndarray:
    """Compute one row of values per monomial by multiplying an earlier monomial by one feature."""
    features = np.ascontiguousarray(block.T)
    monomials = _list_monomials(len(features), degree)
    values = np.empty((len(monomials), len(block)))
    memo = {(): 1.0}
    for monomial, row in zip(monomials, values, strict=True):
        memo[monomial] = np.multiply(
            memo[monomial[:-1]], features[monomial[-1]], out=row
        )
    return values
