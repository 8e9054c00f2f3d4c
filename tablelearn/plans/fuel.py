"""Polynomial regression of fuel economy on car features."""

from __future__ import annotations

from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.numeric import double_literal
from tablelearn.learning import polynomial
from tablelearn.learning.elastic_net import ElasticNetParams
from tablelearn.plans import reports
from tablelearn.plans.datasets import AUTO
from tablelearn.runtime.frames import create_local_df
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.storage.runs import job_run

NUM_FOLDS = 5
# Every combination of degree, penalty, L1 ratio and intercept.
PARAM_GRID = tuple(
    polynomial.Candidate(degree, ElasticNetParams(penalty, l1_ratio, has_intercept))
    for degree, penalty, l1_ratio, has_intercept in product(
        (2, 5), (0.1, 0.01), (0.0, 0.5, 1.0), (True, False)
    )
)


def train_fuel_model(training: reports.TrainingContext) -> polynomial.CrossValidation:
    """Run a grid search on the train split and publish the refitted best model."""
    cv_result = _cross_validate(
        training.examples.where(reports.IN_TRAIN), training.seed
    )
    best = cv_result.best
    training.publish(
        cv_result.fit, "identity", best.degree, parameters=_get_candidate_params(best)
    )
    return cv_result


def run_fuel_economy(lines: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Select a polynomial model by cross-validation on the train split and score all examples.

    Writes ``predictions``, ``quarantine``, the ``grid`` of candidates with their errors, and the
    refitted best model in ``model.json``. The model is saved to ``<output>/models/auto``.
    """
    spark = lines.sparkSession
    with job_run(spark, output) as run:
        training = reports.TrainingContext.on(run, AUTO, lines, seed)
        cv_result = train_fuel_model(training)
        degree = cv_result.best.degree
        net_params = cv_result.best.net
        run.write_soon("grid", lambda: _build_grid_results(spark, cv_result))
        return reports.write_predictions(
            run,
            cv_result.predict(training.examples),
            "prediction",
            f"{degree} AS degree",
            f"{double_literal(net_params.penalty)} AS penalty",
            f"{double_literal(net_params.l1_share)} AS l1_share",
            f"{net_params.has_intercept} AS has_intercept",
        )


def fuel_economy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's split and predicted MPG, along with the selected hyperparameters."""
    return run_fuel_economy(AUTO.lines(spark, folder), new_scratch_path(spark, "fuel"))


def fuel_cross_validation(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return the five-fold mean RMSE of all 24 candidates on the full dataset and refit the best.

    If fewer than two folds are non-empty, the means are null and no candidate is flagged as best.
    """
    examples = AUTO.training_examples(AUTO.lines(spark, folder), pinned=True)
    with job_run(spark, new_scratch_path(spark, "fuel")) as run:
        cv_result = _cross_validate(examples, seed)
        if cv_result.mean_rmse[cv_result.best] is not None:
            run.report(
                "model",
                parameters=_get_candidate_params(cv_result.best),
                **cv_result.fit.facts(),
            )
        return _build_grid_results(spark, cv_result)


def polynomial_features(spark: SparkSession, folder: str, degree: int = 2) -> DataFrame:
    """Expand each car's features into all monomials up to ``degree``."""
    examples = AUTO.examples(AUTO.lines(spark, folder))
    return polynomial.with_monomials(examples, degree).select(
        "line_id", "label", "monomials"
    )


def _cross_validate(examples: DataFrame, seed: int) -> polynomial.CrossValidation:
    return polynomial.cross_validate(
        examples, AUTO.layout.width, "line_id", PARAM_GRID, NUM_FOLDS, seed
    )


def _get_candidate_params(candidate: polynomial.Candidate) -> dict[str, object]:
    return {"degree": candidate.degree, **asdict(candidate.net)}


def _build_grid_results(
    spark: SparkSession, cv_result: polynomial.CrossValidation
) -> DataFrame:
    rows = [
        (
            candidate.degree,
            candidate.net.penalty,
            candidate.net.l1_share,
            candidate.net.has_intercept,
            polynomial.monomial_count(AUTO.layout.width, candidate.degree),
            cv_result.fit.examples,
            mean_rmse,
            candidate == cv_result.best and mean_rmse is not None,
        )
        for candidate, mean_rmse in cv_result.mean_rmse.items()
    ]
    return create_local_df(
        spark,
        rows,
        "degree int, penalty double, l1_share double, has_intercept boolean, monomials int, "
        "examples bigint, mean_rmse double, is_best boolean",
    )
