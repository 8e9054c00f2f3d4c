"""Classification and regression metrics, each computed in one aggregation for all groups.

The input has the columns ``label`` and ``prediction``, or ``label`` and ``probability``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelearn.functions.numeric import is_finite, log_loss
from tablelearn.runtime.frames import aggregate_by

ERROR_RATE = "avg(CAST(prediction != label AS DOUBLE))"
MEAN_LOG_LOSS = (
    f"avg({log_loss('probability', 'label')}) FILTER (WHERE probability IS NOT NULL)"
)


def compute_classification_errors(
    scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the misclassification count and error rate."""
    return aggregate_by(
        scores,
        by,
        examples="count(1)",
        errors="count_if(prediction != label)",
        error_rate=ERROR_RATE,
    )


def log_losses(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean log loss of the model and of a baseline predicting the group's mean label."""
    losses = aggregate_by(
        scores,
        by,
        examples="count(1)",
        positive_share="avg(label)",
        log_loss=MEAN_LOG_LOSS,
    )
    positive_loss = log_loss("positive_share", "1")
    negative_loss = log_loss("positive_share", "0")
    baseline = (
        f"positive_share * {positive_loss} + (1 - positive_share) * {negative_loss}"
    )
    return losses.selectExpr("*", f"{baseline} AS baseline_log_loss")


def with_residual(scores: DataFrame) -> DataFrame:
    """Add ``residual``: the label minus the prediction."""
    return scores.selectExpr("*", "label - prediction AS residual")


def compute_sums_of_squares(
    scores: DataFrame, by: Sequence[str] = (), weight: str = "1D"
) -> DataFrame:
    """Compute the ANOVA sums of squares. A null or non-finite ``weight`` is treated as 1.

    Sums of squares about the mean label are derived from online variances, which avoids a second
    pass and catastrophic cancellation.
    """
    return aggregate_by(
        with_residual(scores),
        by,
        examples="count(1)",
        label_ss="sum(label * label)",
        residual_ss="sum(residual * residual)",
        total_ss="if(min(label) = max(label), 0D, count(1) * var_pop(label))",
        explained_ss="count(1) * (var_pop(prediction) + pow(avg(residual), 2))",
        weighted_residual_ss=f"sum(if({is_finite(weight)}, {weight}, 1D) * residual * residual)",
        absolute_residuals="sum(abs(residual))",
    )


def compute_regression_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, MSE, RMSE, R squared (null for constant labels) and explained variance."""
    return compute_sums_of_squares(scores, by).selectExpr(
        *by,
        "examples",
        "try_divide(absolute_residuals, examples) AS mae",
        "try_divide(residual_ss, examples) AS mse",
        "sqrt(try_divide(residual_ss, examples)) AS rmse",
        "1 - try_divide(residual_ss, total_ss) AS r2",
        "try_divide(explained_ss, examples) AS explained_variance",
    )
