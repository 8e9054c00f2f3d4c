"""Regression models for the median home value of a district."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tablelearn.learning.elastic_net import ElasticNetParams, fit_linear
from tablelearn.learning.least_squares import infer_coefficients
from tablelearn.learning.linear import LinearFit
from tablelearn.learning.scorer import Scorer
from tablelearn.operators.charts import compute_regression_lines
from tablelearn.operators.statistics import compute_spearman_correlations
from tablelearn.plans import reports
from tablelearn.plans.datasets import HOUSING
from tablelearn.plans.saved_models import get_valid_models
from tablelearn.runtime.frames import create_local_df
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.sources.feeds import HOUSING_FEATURES
from tablelearn.sources.tables import read_table
from tablelearn.storage.runs import job_run

CHARTED_FEATURE = HOUSING_FEATURES.index("lstat")

_WIDTH = HOUSING.layout.width


def train_housing_model(training: reports.TrainingContext) -> Scorer:
    """Fit an elastic-net model on the train split and publish it."""
    params = ElasticNetParams()
    fit = fit_linear(training.examples.where(reports.IN_TRAIN), _WIDTH, params)
    return training.publish(fit, "identity", parameters=asdict(params))


def run_housing_value(lines: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Train an elastic-net linear model from raw lines and return predictions for all districts.

    Writes ``predictions`` with residuals, ``quarantine``, the fit and its training metrics in
    ``model.json``, and the ``regression_line`` chart data. The model is saved to
    ``<output>/models/housing``.
    """
    spark = lines.sparkSession
    with job_run(spark, output) as run:
        training = reports.TrainingContext.on(run, HOUSING, lines, seed)
        examples = training.examples
        model = train_housing_model(training).model
        model_rows = [(model.weights, model.intercept)]
        models = create_local_df(
            spark, model_rows, "weights array<double>, intercept double"
        )
        run.write_soon(
            "regression_line",
            lambda: compute_regression_lines(examples, CHARTED_FEATURE, models),
        )
        scored = model.regress(examples, HOUSING.layout)
        return reports.write_predictions(run, scored, "prediction", "residual")


def run_housing_fit(lines: DataFrame, output: str, net: ElasticNetParams) -> LinearFit:
    """Fit an elastic net on all districts and write the fit and parameters to ``model.json``."""
    with job_run(lines.sparkSession, output) as run:
        fit = fit_linear(HOUSING.examples(lines), _WIDTH, net)
        run.report("model", parameters=asdict(net), **fit.facts())
        return fit


def housing_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's split, predicted value and residual."""
    return run_housing_value(
        HOUSING.lines(spark, folder), new_scratch_path(spark, "housing")
    )


def housing_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the elastic-net fit on all districts in one row; empty unless the labels vary."""
    output = new_scratch_path(spark, "housing")
    fit = run_housing_fit(HOUSING.lines(spark, folder), output, ElasticNetParams())
    model = fit.model
    summary = (
        fit.examples,
        model.weights,
        model.intercept,
        fit.iterations,
        fit.objective_history,
        fit.rmse,
        fit.r2,
    )
    return create_local_df(
        spark,
        [] if fit.r2 is None else [summary],
        "examples bigint, weights array<double>, intercept double, iterations int, "
        "objective_history array<double>, rmse double, r2 double",
    )


def coefficient_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the OLS coefficients for home value, with standard errors, t-values and p-values."""
    return infer_coefficients(HOUSING.examples(HOUSING.lines(spark, folder)), _WIDTH)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Spearman rank correlation of each pair of district features."""
    examples = HOUSING.examples(HOUSING.lines(spark, folder))
    return compute_spearman_correlations(examples, "line_id", "features", _WIDTH)


def housing_regression_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean home values by ``lstat`` bucket, with each saved linear model's fitted line."""
    models = get_valid_models(
        read_table(spark, folder, "saved_models"), [HOUSING], ["linear"]
    )
    examples = HOUSING.examples(HOUSING.lines(spark, folder))
    return compute_regression_lines(
        examples, CHARTED_FEATURE, models.select("model_id", "weights", "intercept")
    )
