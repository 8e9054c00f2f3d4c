"""Predict the market direction of a trading day from the preceding days."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablelearn.learning.elastic_net import ElasticNetParams, fit_logistic
from tablelearn.operators.charts import downsample_series
from tablelearn.operators.sampling import TRAIN_VALIDATION_TEST_RATIOS, with_split
from tablelearn.plans import reports
from tablelearn.plans.datasets import MARKET
from tablelearn.runtime.frames import create_local_df
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.sources.feeds import MARKET_FEATURES
from tablelearn.storage.runs import job_run

CONVERGENCE_PARAMS = ElasticNetParams(max_iterations=None, tolerance=1e-14)


def run_market_direction(lines: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Train an elastic-net logistic model from raw lines and return predictions for all days.

    Writes ``predictions``, ``quarantine``, the fit in ``model.json``, the threshold metrics, curves
    and AUCs for the train and test splits, and the ``volume_series`` chart data. The model is saved
    to ``<output>/models/market``.
    """
    with job_run(lines.sparkSession, output) as run:
        training = reports.TrainingContext.on(run, MARKET, lines, seed)
        run.write_soon("volume_series", lambda: _build_volume_series(training.examples))
        scorer = reports.train_elastic_net_classifier(training)
        return reports.evaluate_classifier(training, scorer, ["train", "test"])


def market_direction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trading day's split and the predicted probability that the market goes up."""
    return run_market_direction(
        MARKET.lines(spark, folder), new_scratch_path(spark, "market")
    )


def random_split(
    spark: SparkSession,
    folder: str,
    ratios: Mapping[str, float] = TRAIN_VALIDATION_TEST_RATIOS,
    seed: int = 0,
) -> DataFrame:
    """Assign each trading day to a split, determined only by its id and the seed."""
    days = MARKET.compact(MARKET.lines(spark, folder)).select("line_id", "label")
    return with_split(days, "line_id", ratios, seed)


def market_volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return trading volume by day index, downsampled to at most 1000 buckets."""
    return _build_volume_series(MARKET.examples(MARKET.lines(spark, folder)))


def logistic_elastic_net_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return converged weights fitted on all days, intercept last; empty if a class is missing."""
    examples = MARKET.examples(MARKET.lines(spark, folder))
    fit = fit_logistic(examples, MARKET.layout.width, CONVERGENCE_PARAMS)
    has_minimum = fit.examples and math.isfinite(fit.model.intercept)
    weights = (*fit.model.weights, fit.model.intercept) if has_minimum else ()
    return create_local_df(spark, enumerate(weights), "term int, weight double")


def _build_volume_series(examples: DataFrame) -> DataFrame:
    volumes = examples.selectExpr(
        "line_id", f"features[{MARKET_FEATURES.index('volume')}] AS volume"
    )
    return downsample_series(volumes, "line_id", "volume")
