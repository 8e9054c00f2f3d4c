"""Credit approval: train and tune a logistic regression model on anonymised applications."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tablelearn.learning.descent import DescentParams, fit_logistic, compute_log_losses
from tablelearn.learning.genetic import GeneticParams, search_features
from tablelearn.learning.linear import LinearFit
from tablelearn.learning.scorer import Scorer
from tablelearn.operators.rows import deduplicate_with_counts
from tablelearn.operators.sampling import TRAIN_VALIDATION_TEST_RATIOS, with_split
from tablelearn.plans import reports
from tablelearn.plans.datasets import CREDIT
from tablelearn.runtime.frames import create_local_df
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.storage.runs import job_run

# Candidate step sizes and regularisation penalties. Ties go to the earliest candidate.
PARAM_GRID = tuple(
    DescentParams(step, penalty) for step in (1.0, 10.0) for penalty in (1e-6, 1e-3)
)


@dataclass(frozen=True)
class GridSearch:
    """The fit of each ``PARAM_GRID`` candidate, and its log loss if there are validation rows."""

    fits: dict[DescentParams, LinearFit]
    log_losses: dict[DescentParams, float]
    validation_rows: int

    @classmethod
    def on(cls, examples: DataFrame) -> GridSearch:
        """Fit on the train split of ``examples`` and evaluate on the validation split."""
        fits = fit_logistic(
            examples.where(reports.IN_TRAIN), CREDIT.layout.width, PARAM_GRID
        )
        row_count, losses = compute_log_losses(
            examples.where(reports.IN_VALIDATION), [f.model for f in fits]
        )
        return cls(
            dict(zip(PARAM_GRID, fits, strict=True)),
            dict(zip(PARAM_GRID, losses, strict=False)),
            row_count,
        )

    @property
    def best(self) -> DescentParams:
        """The candidate with the lowest validation loss."""
        return min(self.log_losses, key=self.log_losses.get, default=PARAM_GRID[0])


def train_credit_model(training: reports.TrainingContext) -> Scorer:
    """Run the grid search and publish the best model with every candidate's validation loss."""
    search = GridSearch.on(training.examples)
    losses = [
        {**asdict(c), "validation_log_loss": search.log_losses.get(c)}
        for c in PARAM_GRID
    ]
    best_fit = search.fits[search.best]
    best_params = asdict(search.best)
    return training.publish(
        best_fit, "clamped_sigmoid", candidates=losses, parameters=best_params
    )


def run_credit_approval(lines: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Tune a logistic model on raw applications, and return its predictions for all examples.

    The run writes ``predictions``, ``quarantine``, the candidate losses and best model in
    ``model.json``, and the threshold metrics, curves and AUCs for the test split. The model is
    saved in ``<output>/models/credit``.
    """
    with job_run(lines.sparkSession, output) as run:
        training = reports.TrainingContext.on(run, CREDIT, lines, seed)
        return reports.evaluate_classifier(
            training, train_credit_model(training), ["test"]
        )


def credit_approval_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct application with its split and its score from the tuned model."""
    return run_credit_approval(
        CREDIT.lines(spark, folder), new_scratch_path(spark, "credit")
    )


def credit_one_hot_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated applications as sparse vectors, with their occurrence counts."""
    slots, values = CREDIT.layout.sparse()
    deduplicated = deduplicate_with_counts(
        CREDIT.compact(CREDIT.lines(spark, folder)), "line_id"
    )
    return deduplicated.selectExpr(
        "line_id", "label", f"{slots} AS slots", f"{values} AS vals", "copies"
    )


def logistic_descent_weights(
    spark: SparkSession, folder: str, step: float = 10.0, penalty: float = 1e-6
) -> DataFrame:
    """Fit logistic regression by gradient descent on all distinct applications.

    Returns the weights, with the intercept last.
    """
    examples = CREDIT.training_examples(CREDIT.lines(spark, folder))
    [fit] = fit_logistic(examples, CREDIT.layout.width, [DescentParams(step, penalty)])
    weights = (*fit.model.weights, fit.model.intercept) if fit.examples else ()
    rows = [(slot, weight, fit.iterations) for slot, weight in enumerate(weights)]
    return create_local_df(spark, rows, "slot int, weight double, rounds int")


def credit_grid_search(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return the validation log loss for each step size and penalty.

    The result is empty if the train or validation split is empty.
    """
    examples = CREDIT.training_examples(CREDIT.lines(spark, folder), pinned=True)
    search = GridSearch.on(
        with_split(examples, "line_id", TRAIN_VALIDATION_TEST_RATIOS, seed)
    )
    train_rows = search.fits[search.best].examples
    row_counts = examples.count(), train_rows, search.validation_rows
    return create_local_df(
        spark,
        [
            (params.step, params.penalty, *row_counts, loss, params == search.best)
            for params, loss in search.log_losses.items()
            if train_rows
        ],
        "step double, penalty double, examples bigint, train_rows bigint, validation_rows bigint, "
        "log_loss double, is_best boolean",
    )


def genetic_feature_search(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return the history of a genetic search for the features that best separate the classes."""
    examples = CREDIT.training_examples(CREDIT.lines(spark, folder))
    return search_features(examples, CREDIT.layout.width, GeneticParams(seed=seed))
