"""Evaluation of deployed models from their score logs. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.numeric import is_finite
from tablelearn.learning.least_squares import infer_weighted_coefficients
from tablelearn.operators import metrics
from tablelearn.operators.curves import ClassificationCurves, downsample_roc_curves
from tablelearn.sources.tables import read_table

HAS_LABEL = "label IN (0, 1)"
HAS_CLASS = "prediction IN (0, 1)"
HAS_PROBABILITY = "probability BETWEEN 0 AND 1"

_BY_MODEL = ["model_id"]


def classification_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's misclassification count and error rate."""
    scores = read_table(spark, folder, "class_scores").where(
        f"{HAS_LABEL} AND {HAS_CLASS}"
    )
    return metrics.compute_classification_errors(scores, _BY_MODEL)


def log_loss_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each classifier's log loss with a baseline that always predicts the mean label."""
    return metrics.log_losses(_probabilities(spark, folder), _BY_MODEL)


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's precision, recall and F-measures at every distinct probability."""
    return _build_curves(spark, folder).thresholds()


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's ROC curve, with one point per distinct probability."""
    return _build_curves(spark, folder).roc()


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's precision-recall curve, with one point per distinct probability."""
    return _build_curves(spark, folder).precision_recall()


def area_under_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact areas under each classifier's ROC and precision-recall curves."""
    return _build_curves(spark, folder).areas()


def roc_curve_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each ROC curve to at most 202 exact points, preserving AUC to within 0.005."""
    return downsample_roc_curves(_probabilities(spark, folder), _BY_MODEL)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each regressor's MAE, MSE, RMSE, R squared and explained variance."""
    return metrics.compute_regression_metrics(
        _read_regression_scores(spark, folder), _BY_MODEL
    )


def sums_of_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each regressor's sums of squares, plus residual variance if it has a saved model."""
    sums = metrics.compute_sums_of_squares(
        _read_regression_scores(spark, folder), _BY_MODEL, weight="weight"
    )
    parameter_counts = read_table(spark, folder, "saved_models").selectExpr(
        "model_id",
        "array_size(weights) + CAST(intercept IS NOT NULL AS INT) AS parameters",
    )
    return sums.join(parameter_counts, "model_id", "left").selectExpr(
        *sums.drop("absolute_residuals").columns,
        "examples - parameters AS dof",
        "if(examples > parameters, weighted_residual_ss / (examples - parameters), NULL) AS sigma2",
    )


def weighted_coefficient_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each regressor's calibration line by weighted least squares of labels on predictions.

    Term 0 is the slope and term 1 the intercept, ideally 1 and 0. Null or non-finite weights
    default to 1, and rows with a negative weight are dropped.
    """
    weight_expr = f"if({is_finite('weight')}, weight, 1D)"
    scores = _read_regression_scores(spark, folder).where(f"{weight_expr} >= 0")
    return infer_weighted_coefficients(
        scores, ["prediction"], "label", weight_expr, _BY_MODEL
    )


def _probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "class_scores").where(
        f"{HAS_LABEL} AND {HAS_PROBABILITY}"
    )


def _build_curves(spark: SparkSession, folder: str) -> ClassificationCurves:
    return ClassificationCurves.of(
        _probabilities(spark, folder), "probability", _BY_MODEL
    )


def _read_regression_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = read_table(spark, folder, "regression_scores")
    return scores.where(f"{is_finite('label')} AND {is_finite('prediction')}")
