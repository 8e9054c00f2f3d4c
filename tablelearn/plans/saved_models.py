"""Batch scoring and evaluation of saved linear models on their corresponding feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.numeric import all_finite, clamped_sigmoid, log_loss
from tablelearn.functions.text import string_literal
from tablelearn.operators.curves import ClassificationCurves
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.matrices import compute_weighted_sums
from tablelearn.operators.metrics import with_residual
from tablelearn.plans.datasets import AUTO, CREDIT, DEPOSIT, HOUSING, MARKET, Dataset
from tablelearn.runtime.frames import union_by_name
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.sources.tables import read_table
from tablelearn.storage.runs import job_run

CLASSIFIER_KINDS = ("logistic", "svm")
CLASSIFICATION_DATASETS = (CREDIT, DEPOSIT, MARKET)
REGRESSION_DATASETS = (HOUSING, AUTO)

ScoringInputs = Sequence[tuple[Dataset, DataFrame]]


def validate_models(
    models: DataFrame, datasets: Sequence[Dataset], kinds: Sequence[str]
) -> DataFrame:
    """Filter models by feed and kind, adding the expected ``width`` and any error as ``fault``."""
    width_cases = " ".join(
        f"WHEN {string_literal(d.feed.name)} THEN {d.layout.width}" for d in datasets
    )
    coefficients = "array_append(weights, coalesce(intercept, 0D))"
    error_expr = (
        "CASE WHEN NOT array_size(weights) <=> width THEN 'wrong_width' "
        f"WHEN NOT {all_finite(coefficients)} THEN 'not_finite' END"
    )
    return (
        models.selectExpr("*", f"CASE feed {width_cases} END AS width")
        .where(
            f"width IS NOT NULL AND kind IN ({', '.join(map(string_literal, kinds))})"
        )
        .selectExpr("*", f"{error_expr} AS fault")
    )


def get_valid_models(
    models: DataFrame, datasets: Sequence[Dataset], kinds: Sequence[str]
) -> DataFrame:
    """Return the models with one finite weight per feature and a finite or null intercept."""
    return (
        validate_models(models, datasets, kinds)
        .where("fault IS NULL")
        .drop("width", "fault")
    )


def unusable_models(
    models: DataFrame, datasets: Sequence[Dataset], kinds: Sequence[str]
) -> DataFrame:
    """Return the models of the given feeds and kinds that fail validation, with the reason."""
    invalid_df = validate_models(models, datasets, kinds).where("fault IS NOT NULL")
    return invalid_df.selectExpr(
        "model_id", "feed", "array_size(weights) AS weights", "width", "fault"
    )


def with_margins(dataset: Dataset, lines: DataFrame, models: LookupTable) -> DataFrame:
    """Join each valid example to every model for its feed and add the ``margin`` column."""
    # A plain literal would be constant-folded, removing the join key. The lambda also keeps parsing
    # and scoring in separate Java methods; fused, they exceed the JIT compiler's method size limit.
    feed_expr = f"explode(transform(array({string_literal(dataset.feed.name)}), name -> name)) AS feed"
    examples = dataset.examples(lines).selectExpr("*", feed_expr)
    joined_df = models.attach(
        examples, ["feed"], "inner", keys_like=lines.selectExpr(feed_expr)
    )
    return joined_df.selectExpr(
        "*", f"{dataset.layout.dot('weights')} + coalesce(intercept, 0D) AS margin"
    )


def run_classifier_scoring(
    inputs: ScoringInputs, models: DataFrame, output: str
) -> DataFrame:
    """Score valid lines with each classifier for their feed, then write and return ``scores``.

    Models that fail validation are written to the ``unusable_models`` table.
    """
    datasets = [dataset for dataset, _ in inputs]
    with job_run(models.sparkSession, output) as run:
        run.write_soon(
            "unusable_models",
            lambda: unusable_models(models, datasets, CLASSIFIER_KINDS),
        )
        scores = _compute_margins(inputs, models, CLASSIFIER_KINDS).selectExpr(
            "model_id",
            "line_id",
            "label",
            "margin",
            f"if(kind = 'logistic', {clamped_sigmoid('margin')}, NULL) AS probability",
            "CAST(margin > 0 AS DOUBLE) AS prediction",
        )
        return run.write("scores", scores)


def run_regression_scoring(
    inputs: ScoringInputs, models: DataFrame, output: str
) -> DataFrame:
    """Like :func:`run_classifier_scoring`, but write ``residuals`` for linear regression models."""
    datasets = [dataset for dataset, _ in inputs]
    with job_run(models.sparkSession, output) as run:
        run.write_soon(
            "unusable_models", lambda: unusable_models(models, datasets, ["linear"])
        )
        margins = _compute_margins(inputs, models, ["linear"])
        predictions = margins.selectExpr(
            "model_id", "line_id", "label", "margin AS prediction"
        )
        return run.write("residuals", with_residual(predictions))


def classifier_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved classifier's margin, probability and class per valid line of its feed."""
    return run_classifier_scoring(
        *_read_scoring_inputs(spark, folder, CLASSIFICATION_DATASETS),
        new_scratch_path(spark, "scores"),
    )


def regression_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved regressor's prediction and residual per valid line of its feed."""
    return run_regression_scoring(
        *_read_scoring_inputs(spark, folder, REGRESSION_DATASETS),
        new_scratch_path(spark, "residuals"),
    )


def saved_model_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error rate, ROC AUC and log loss of each saved classifier on its feed.

    ``is_best`` flags the logistic model with the lowest log loss for each feed.
    """
    inputs, models = _read_scoring_inputs(spark, folder, CLASSIFICATION_DATASETS)
    probability = clamped_sigmoid("threshold")
    loss_expr = (
        f"ones * {log_loss(probability, '1')} + zeros * {log_loss(probability, '0')}"
    )
    totals = ClassificationCurves.of(
        _compute_margins(inputs, models, CLASSIFIER_KINDS), "margin", by=["model_id"]
    ).areas(
        examples="sum(ones + zeros)",
        errors="sum(if(threshold > 0, zeros, ones))",
        loss=f"sum({loss_expr})",
    )
    metrics_df = totals.join(models, "model_id").selectExpr(
        "model_id",
        "feed",
        "examples",
        "errors / examples AS error_rate",
        "if(positives > 0 AND negatives > 0, roc_area, NULL) AS roc_area",
        "if(kind = 'logistic', loss / examples, NULL) AS log_loss",
    )
    # Round the loss so that identical models tie regardless of floating-point summation order.
    order_by = "round(log_loss, 12) NULLS LAST, model_id"
    rank_expr = f"row_number() OVER (PARTITION BY feed ORDER BY {order_by})"
    return metrics_df.selectExpr(
        "*", f"log_loss IS NOT NULL AND {rank_expr} = 1 AS is_best"
    )


def weighted_vector_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved logistic credit model's log-loss gradient over all valid applications."""
    models = LookupTable.of(
        get_valid_models(
            read_table(spark, folder, "saved_models"), [CREDIT], ["logistic"]
        )
    )
    margins = with_margins(CREDIT, CREDIT.lines(spark, folder), models)
    residual_expr = f"{clamped_sigmoid('margin')} - label"
    sums = compute_weighted_sums(
        margins, ["model_id"], residual_expr, "features", CREDIT.layout.width
    )
    return sums.selectExpr(
        "model_id", "slot", "weighted_sum", "weighted_sum / rows AS gradient"
    )


def _read_scoring_inputs(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset]
) -> tuple[ScoringInputs, DataFrame]:
    inputs = [(dataset, dataset.lines(spark, folder)) for dataset in datasets]
    return inputs, read_table(spark, folder, "saved_models")


def _compute_margins(
    inputs: ScoringInputs, models: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    valid_models = LookupTable.of(
        get_valid_models(models, [dataset for dataset, _ in inputs], kinds)
    )
    columns = ["model_id", "feed", "kind", "line_id", "label", "margin"]
    return union_by_name(
        with_margins(dataset, lines, valid_models).select(*columns)
        for dataset, lines in inputs
    )
