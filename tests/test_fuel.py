"""Test the cross-validated polynomial regression models for fuel economy."""

import tracemalloc
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tablelearn.learning import polynomial
from tablelearn.operators.moments import compute_block_moments
from tablelearn.operators.sampling import TRAIN_VALIDATION_TEST_RATIOS
from tablelearn.plans import fuel
from tablelearn.plans.datasets import AUTO
from tablelearn.plans.feeds_sql import AUTO_EXAMPLES
from tests import brute_force
from tests.support import (
    JobOutput,
    assert_split_fractions,
    to_pandas_by_line_id,
    query_examples,
)


def least_squares_rmse(features, labels, degree):
    factors = brute_force.add_intercept_column(
        (features - features.mean(axis=0)) / features.std(axis=0)
    ).T
    design = np.array(
        [
            np.prod(combination, axis=0)
            for combination in combinations_with_replacement(factors, degree)
        ]
    ).T
    return np.sqrt(np.mean((design @ np.linalg.lstsq(design, labels)[0] - labels) ** 2))


def test_cross_validation_rmse_is_within_expected_bounds(spark, small_tables):
    _, labels, features = query_examples(AUTO_EXAMPLES, small_tables)
    rows = fuel.fuel_cross_validation(spark, small_tables).collect()
    assert len({row[:4] for row in rows}) == 24
    assert {(row.degree, row.monomials, row.examples) for row in rows} == {
        (2, 35, len(labels)),
        (5, 791, len(labels)),
    }
    best = min(rows, key=lambda row: row.mean_rmse)
    assert [row for row in rows if row.is_best] == [best]
    assert best.mean_rmse < 0.45 * labels.std()
    lower_bounds = {
        degree: least_squares_rmse(features, labels, degree) for degree in (2, 5)
    }
    assert all(row.mean_rmse > 0.95 * lower_bounds[row.degree] for row in rows)


def test_job_predictions_match_reported_polynomial(spark, small_tables, tmp_path):
    _, labels, _ = query_examples(AUTO_EXAMPLES, small_tables)
    result = to_pandas_by_line_id(
        fuel.run_fuel_economy(AUTO.lines(spark, small_tables), str(tmp_path))
    )
    assert_split_fractions(result.split, TRAIN_VALIDATION_TEST_RATIOS)
    held_out_errors = (result.prediction - labels)[result.split != "train"]
    assert np.sqrt(np.mean(held_out_errors**2)) < labels.std() / 2

    output = JobOutput(spark, tmp_path)
    report, [best] = (
        output.report("model"),
        output.table("grid").where("is_best").collect(),
    )
    assert set(
        result[["degree", "penalty", "l1_share", "has_intercept"]].itertuples(
            index=False
        )
    ) == {best[:4]}
    monomials = np.stack(
        to_pandas_by_line_id(
            fuel.polynomial_features(spark, small_tables, best.degree)
        ).monomials
    )
    assert result.prediction.to_numpy() == pytest.approx(
        monomials @ report["weights"] + report["intercept"]
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_block_moments_and_predictions_do_not_materialize_all_monomials():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 7))
    labels = rng.random(20_000)
    weights = rng.random(791)
    monomials = polynomial._expand_monomials(features, 5).T

    block = np.column_stack([features, labels, np.zeros(len(labels))])
    moments_by_fold, peak_bytes = measure_peak_memory(
        lambda: polynomial._moments_by_fold(5, block)
    )
    assert peak_bytes < monomials.nbytes / 2
    expected_moments = compute_block_moments(np.column_stack([monomials, labels]))
    for actual, expected in zip(moments_by_fold[0], expected_moments, strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)

    predictions, peak_bytes = measure_peak_memory(
        lambda: polynomial._evaluate_polynomial(5, weights, 2.0, features)
    )
    assert peak_bytes < monomials.nbytes / 4
    np.testing.assert_allclose(predictions[:, 0], monomials @ weights + 2, rtol=1e-12)
