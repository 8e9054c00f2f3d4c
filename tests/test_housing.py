"""Test the linear regression models for home value."""

import numpy as np
import pytest

from tablelearn.operators.sampling import TRAIN_VALIDATION_TEST_RATIOS
from tablelearn.plans import housing
from tablelearn.plans.datasets import HOUSING
from tablelearn.plans.feeds_sql import HOUSING_EXAMPLES
from tests import brute_force
from tests.support import (
    JobOutput,
    assert_split_fractions,
    to_pandas_by_line_id,
    query_examples,
)


def test_summary_reports_near_optimal_fit(spark, tables):
    _, labels, features = query_examples(HOUSING_EXAMPLES, tables)
    [summary] = housing.housing_model_summary(spark, tables).collect()
    model = np.array(summary.weights), summary.intercept
    assert (
        brute_force.relative_objective_improvement(
            features, labels, *model, logistic=False
        )
        > 0.99
    )

    history = summary.objective_history
    expected_objectives = [
        brute_force.elastic_net_objective(features, labels, *params, False)
        for params in ((np.zeros(13), labels.mean()), model)
    ]
    assert [history[0], history[-1]] == pytest.approx(expected_objectives, rel=1e-9)
    assert (
        history == sorted(history, reverse=True)
        and len(history) == summary.iterations + 1 <= 11
    )

    mse = np.mean((labels - features @ model[0] - model[1]) ** 2)
    assert (summary.examples, summary.rmse, summary.r2) == pytest.approx(
        (len(labels), mse**0.5, 1 - mse / labels.var()), rel=1e-9
    )


def test_job_predicts_with_model_fitted_on_train_split(spark, small_tables, tmp_path):
    ids, labels, features = query_examples(HOUSING_EXAMPLES, small_tables)
    result = to_pandas_by_line_id(
        housing.run_housing_value(HOUSING.lines(spark, small_tables), str(tmp_path))
    )
    assert (result.line_id == ids).all()
    assert_split_fractions(result.split, TRAIN_VALIDATION_TEST_RATIOS)

    output = JobOutput(spark, tmp_path)
    report = output.report("model")
    model = report["weights"], report["intercept"]
    train = result.split == "train"
    assert (
        brute_force.relative_objective_improvement(
            features[train], labels[train], *model, logistic=False
        )
        > 0.99
    )
    assert result.residual.to_numpy() == pytest.approx(
        labels - features @ model[0] - model[1]
    )
    assert report["rmse"] == pytest.approx(
        np.sqrt(np.mean(result.residual[train] ** 2))
    )
    assert output.table("regression_line").toPandas().points.sum() == len(ids)


def test_coefficient_inference_matches_normal_equations(spark, tables):
    _, labels, features = query_examples(HOUSING_EXAMPLES, tables)
    design = brute_force.add_intercept_column(features)
    estimates, [residual_ss], *_ = np.linalg.lstsq(design, labels)
    dof = len(labels) - 14
    std_errors = np.sqrt(residual_ss / dof * np.diag(np.linalg.inv(design.T @ design)))
    result = housing.coefficient_inference(spark, tables).toPandas().sort_values("term")
    assert result.estimate.to_numpy() == pytest.approx(estimates)
    assert result.std_error.to_numpy() == pytest.approx(std_errors)
    assert result.t_value.to_numpy() == pytest.approx(estimates / std_errors)
    assert set(result.dof) == {dof}
    assert ((result.p_value == 0) | (result.p_value >= 1e-9)).all()
