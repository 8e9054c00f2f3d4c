"""Model deployment: train and save models in one run, then batch score raw lines in later runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal
from tablelearn.learning.scorer import LayoutError, Scorer
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.rows import deduplicate_with_counts
from tablelearn.operators.sampling import with_split
from tablelearn.plans import credit, fuel, housing, reports
from tablelearn.plans.datasets import AUTO, CREDIT, DEPOSIT, HOUSING, MARKET, Dataset
from tablelearn.runtime.frames import create_local_df, union_by_name
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.runtime.threads import run_concurrently
from tablelearn.storage.models import has_model, load_model
from tablelearn.storage.runs import job_run

DATASETS = {
    dataset.feed.name: dataset for dataset in (CREDIT, DEPOSIT, MARKET, HOUSING, AUTO)
}

# Each feed's training step, which fits the model, writes its report and saves it.
_TRAINERS = {
    "credit": credit.train_credit_model,
    "deposit": reports.train_elastic_net_classifier,
    "market": reports.train_elastic_net_classifier,
    "housing": housing.train_housing_model,
    "auto": fuel.train_fuel_model,
}
_SCORE_SCHEMA = "feed string, line_id bigint, label double, split string, probability double, prediction double"


def run_training(
    lines: Mapping[str, DataFrame], output: str, seed: int = 0
) -> dict[str, str]:
    """Train each feed's model as its standalone job does, skipping predictions and charts.

    Returns the saved model folder for each feed. Feeds with no training examples save no model.
    """

    def train(feed: str) -> str | None:
        spark = lines[feed].sparkSession
        with job_run(spark, f"{output}/{feed}") as run:
            training = reports.TrainingContext.on(
                run, DATASETS[feed], lines[feed], seed
            )
            _TRAINERS[feed](training)
        return (
            training.model_folder if has_model(spark, training.model_folder) else None
        )

    spark = next(iter(lines.values())).sparkSession
    folders = run_concurrently(spark, *(partial(train, feed) for feed in lines))
    return {feed: folder for feed, folder in zip(lines, folders, strict=True) if folder}


def run_scoring(
    lines: DataFrame,
    output: str,
    model_folder: str,
    feed: str | None = None,
    recall_splits: bool = False,
) -> DataFrame:
    """Score raw lines with the model in ``model_folder``, then write and return ``scores``.

    Lines with a missing or invalid label are still scored, with a null ``label`` and ``split`` set
    to "new". Headers are skipped, and other invalid lines go to ``quarantine``. When scoring the
    model's own training input, set ``recall_splits`` to restore each labelled line's split.

    Raises :class:`LayoutError` if the model is not for ``feed``, or the feature layout has changed.
    """
    spark = lines.sparkSession
    scorer = load_model(spark, model_folder)
    if not isinstance(scorer, Scorer):
        raise LayoutError(
            f"the model in {model_folder} was saved without its feature layout"
        )
    dataset = DATASETS[feed or scorer.feed].with_optional_label()
    scorer.require_layout(dataset.feed.name, dataset.layout)
    with job_run(spark, output) as run:
        valid_df = reports.quarantine_rejected_lines(run, dataset.checked(lines))
        if recall_splits:
            valid_df = _with_training_split(valid_df, dataset, scorer)
        scores = scorer.score(
            dataset.with_features(valid_df), dataset.layout
        ).selectExpr(
            f"{string_literal(scorer.feed)} AS feed",
            "line_id",
            "label",
            f"if(label IS NULL, 'new', {'split' if recall_splits else 'NULL'}) AS split",
            "probability",
            "prediction",
        )
        return run.write("scores", scores)


def model_deployment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model for each of the five labelled feeds, and score valid lines."""
    output = new_scratch_path(spark, "deployment")
    lines = {feed: dataset.lines(spark, folder) for feed, dataset in DATASETS.items()}
    scoring_tasks = (
        partial(
            run_scoring,
            lines[feed],
            f"{output}/{feed}",
            model_folder,
            feed,
            recall_splits=True,
        )
        for feed, model_folder in run_training(lines, f"{output}/training").items()
    )
    return union_by_name(
        [
            create_local_df(spark, [], _SCORE_SCHEMA),
            *run_concurrently(spark, *scoring_tasks),
        ]
    )


def _with_training_split(df: DataFrame, dataset: Dataset, scorer: Scorer) -> DataFrame:
    """Add the training-time ``split``. Deduplicated lines get their first occurrence's split."""
    if not dataset.learn_from_distinct:
        return with_split(df, "line_id", scorer.shares, scorer.seed)
    duplicates = (
        deduplicate_with_counts(df, "line_id").where("copies > 1").drop("copies")
    )
    first_id_lookup = LookupTable.of(
        duplicates.withColumnRenamed("line_id", "first_id")
    )
    joined = first_id_lookup.attach(df, df.drop("line_id").columns)
    return with_split(joined, "coalesce(first_id, line_id)", scorer.shares, scorer.seed)
