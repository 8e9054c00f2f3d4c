"""Pipeline steps shared by the training jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.learning.elastic_net import ElasticNetParams, fit_logistic
from tablelearn.learning.linear import LinearFit
from tablelearn.learning.scorer import Link, Scorer
from tablelearn.operators.curves import ClassificationCurves
from tablelearn.operators.sampling import with_split
from tablelearn.plans.datasets import Dataset
from tablelearn.runtime.scratch import checkpoint_table
from tablelearn.storage.models import save_model
from tablelearn.storage.runs import Run

IN_TRAIN = "split = 'train'"
IN_VALIDATION = "split = 'validation'"
IN_TEST = "split = 'test'"


@dataclass(frozen=True)
class TrainingContext:
    """A training run's dataset and ``examples``, with each example assigned to a ``split``."""

    run: Run
    dataset: Dataset
    examples: DataFrame
    seed: int

    @classmethod
    def on(
        cls, run: Run, dataset: Dataset, lines: DataFrame, seed: int
    ) -> TrainingContext:
        """Parse the lines once, quarantine invalid ones, and assign valid examples to splits."""
        valid_records = quarantine_rejected_lines(
            run, dataset.for_training(dataset.checked(lines))
        )
        examples = with_split(
            dataset.with_features(valid_records), "line_id", dataset.shares, seed
        )
        return cls(run, dataset, examples, seed)

    @property
    def model_folder(self) -> str:
        """The saved model's folder, kept outside the run folders so that its path is stable."""
        return f"{self.run.output}/models/{self.dataset.feed.name}"

    def publish(
        self, fit: LinearFit, link: Link, degree: int = 1, **metadata: Any
    ) -> Scorer:
        """Report the fit in ``model.json`` and save the model unless the training set was empty."""
        feed_name = self.dataset.feed.name
        feature_names = self.dataset.layout.names()
        scorer = Scorer(
            feed_name,
            feature_names,
            fit.model,
            link,
            degree,
            self.dataset.shares,
            self.seed,
        )
        self.run.report("model", **metadata, **fit.facts())
        if fit.examples:
            save_model(self.run.spark, self.model_folder, scorer)
        return scorer


def quarantine_rejected_lines(run: Run, validated: DataFrame) -> DataFrame:
    """Checkpoint validated lines, quarantine rejects other than headers, and return valid lines."""
    checkpointed = checkpoint_table(validated)
    rejected = checkpointed.where("rejection.reason != 'header'")
    run.write_soon("quarantine", lambda: rejected.select("rejection.*"))
    return checkpointed.where("rejection IS NULL").drop("rejection")


def write_validated_lines(run: Run, name: str, validated: DataFrame) -> DataFrame:
    """Write validated lines in a single pass and return the accepted ones. Headers are skipped.

    Accepted lines go to ``<name>/status=accepted``; rejected lines go to
    ``<name>/status=quarantined`` with their ``rejection``.
    """
    # Using explode drops headers without a filter, which would re-evaluate the validation checks.
    status_expr = """explode(CASE
        WHEN rejection IS NULL THEN array('accepted')
        WHEN rejection.reason != 'header' THEN array('quarantined') END) AS status"""
    stored = run.write(
        name, validated.selectExpr("*", status_expr), partition_by="status"
    )
    return stored.where("status = 'accepted'").drop("rejection", "status")


def write_predictions(run: Run, scored: DataFrame, *output_columns: str) -> DataFrame:
    """Write ``predictions`` partitioned by split, so that the test rows can be read separately."""
    predictions = scored.selectExpr("line_id", "label", "split", *output_columns)
    return run.write("predictions", predictions, partition_by="split").select(
        *predictions.columns
    )


def train_elastic_net_classifier(training: TrainingContext) -> Scorer:
    """Fit elastic-net logistic regression on the train split and publish the model."""
    params = ElasticNetParams()
    fit = fit_logistic(
        training.examples.where(IN_TRAIN), training.dataset.layout.width, params
    )
    return training.publish(fit, "sigmoid", parameters=asdict(params))


def evaluate_classifier(
    training: TrainingContext, scorer: Scorer, splits: Sequence[str]
) -> DataFrame:
    """Write and return all predictions; write threshold metrics, curves and AUCs for ``splits``."""
    run = training.run
    scored = scorer.score(training.examples, training.dataset.layout)
    predictions = write_predictions(run, scored, "probability", "prediction")
    eval_predictions = predictions.where(F.col("split").isin(*splits))
    curves = ClassificationCurves.of(
        eval_predictions, "probability", by=["split"]
    ).pinned()
    run.write_soon("thresholds", curves.thresholds)
    run.write_soon("roc_curve", curves.roc)
    run.write_soon("pr_curve", curves.precision_recall)
    run.write_soon("areas", curves.areas)
    return predictions
