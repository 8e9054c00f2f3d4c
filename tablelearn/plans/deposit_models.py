"""Five classifiers that predict whether a bank marketing call ends without a term deposit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal
from tablelearn.learning import trees
from tablelearn.learning.descent import fit_svm, fit_svm_on_blocks
from tablelearn.learning.elastic_net import ElasticNetParams, fit_logistic_on_blocks
from tablelearn.learning.linear import LABELLED_VECTOR_SQL, LinearModel
from tablelearn.operators.blocks import RowBlocks
from tablelearn.operators.curves import ClassificationCurves
from tablelearn.operators.metrics import compute_classification_errors
from tablelearn.operators.rows import deduplicate_with_counts
from tablelearn.operators.sampling import TRAIN_TEST_RATIOS, with_split
from tablelearn.plans import reports
from tablelearn.plans.datasets import DEPOSIT
from tablelearn.runtime.frames import create_local_df, union_by_name
from tablelearn.runtime.scratch import checkpoint_table, pin_measuring, new_scratch_path
from tablelearn.runtime.threads import run_concurrently
from tablelearn.storage.models import Model, load_model, save_model, to_pmml
from tablelearn.storage.runs import job_run

ALGORITHMS = ("svm", "logistic", *trees.ALGORITHMS)
SAVED_ALGORITHMS = ("svm", *trees.ALGORITHMS)

_WIDTH = DEPOSIT.layout.width
_LINEAR_TRAINERS = {
    "svm": fit_svm_on_blocks,
    "logistic": partial(fit_logistic_on_blocks, net=ElasticNetParams()),
}


def fit_classifiers(
    algorithms: Sequence[str], examples: DataFrame, seed: int = 0
) -> dict[str, Model]:
    """Fit a subset of ``ALGORITHMS`` concurrently. With no examples, each model predicts class 0.

    The examples are prepared once for all linear models and once for all tree models.
    """
    spark = examples.sparkSession
    linear_algorithms = [name for name in algorithms if name in _LINEAR_TRAINERS]
    tree_algorithms = [name for name in algorithms if name not in _LINEAR_TRAINERS]

    def fit_linear() -> list[Model]:
        if not linear_algorithms:
            return []
        with RowBlocks(examples, LABELLED_VECTOR_SQL) as blocks:
            tasks = (
                partial(_LINEAR_TRAINERS[name], blocks, _WIDTH)
                for name in linear_algorithms
            )
            return [fit.model for fit in run_concurrently(spark, *tasks)]

    def fit_trees() -> list[Model]:
        prepared = (
            trees.prepare_tree_input(examples, _WIDTH, "line_id")
            if tree_algorithms
            else None
        )
        if prepared is None:
            return [LinearModel.of([0.0] * _WIDTH)] * len(tree_algorithms)
        tasks = (
            partial(trees.fit_trees_on_prepared, prepared, name, seed)
            for name in tree_algorithms
        )
        return run_concurrently(spark, *tasks)

    models = chain(*run_concurrently(spark, fit_linear, fit_trees))
    return dict(zip([*linear_algorithms, *tree_algorithms], models, strict=True))


def classify(model: Model, examples: DataFrame, prefix: str = "") -> DataFrame:
    """Add the model's ``<prefix>score`` and ``<prefix>prediction`` columns."""
    if isinstance(model, LinearModel):
        scored = model.classify(examples, DEPOSIT.layout)
    else:
        scored = model.classify(examples)
    return scored.withColumnsRenamed(
        {name: prefix + name for name in ("score", "prediction")}
    )


def run_deposit_model(
    lines: DataFrame, output: str, algorithm: str, seed: int = 0
) -> DataFrame:
    """Fit ``algorithm`` on an 80% train split of the calls, and return predictions for all splits.

    Every run writes ``predictions`` and ``quarantine``. The logistic run also writes its fit and
    curves, and saves the model with its layout in ``<output>/models/deposit``. Other models are
    saved in ``<output>/models/<algorithm>``, and the job fails unless the reloaded model scores
    every example identically. The SVM run also writes a PMML file and its test ROC AUC, and tree
    runs write their rules and test error.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {algorithm!r}; choose one of {ALGORITHMS}")
    spark = lines.sparkSession
    with job_run(spark, output) as run:
        training = reports.TrainingContext.on(run, DEPOSIT, lines, seed)
        if algorithm == "logistic":
            scorer = reports.train_elastic_net_classifier(training)
            return reports.evaluate_classifier(training, scorer, ["train", "test"])

        examples = training.examples
        fitted = fit_classifiers([algorithm], examples.where(reports.IN_TRAIN), seed)[
            algorithm
        ]
        loaded = _save_and_reload(spark, fitted, f"{output}/models/{algorithm}")
        scored = classify(fitted, classify(loaded, examples, "loaded_"))
        outputs_match = "score <=> loaded_score AND prediction = loaded_prediction"
        verified_prediction = f"if({outputs_match}, prediction, raise_error('the saved model differs')) AS prediction"
        feature_names = DEPOSIT.layout.names()
        if isinstance(fitted, LinearModel):
            run.write_text(
                "model.pmml",
                to_pmml(fitted, f"term deposit {algorithm}", feature_names),
            )
        else:
            run.write_text("rules.txt", fitted.rules(feature_names))
        if algorithm == "svm":
            predictions = reports.write_predictions(
                run, scored, "score AS margin", verified_prediction
            )
            test_predictions = predictions.where(reports.IN_TEST)
            run.write(
                "areas",
                ClassificationCurves.of(
                    test_predictions, "margin", by=["split"]
                ).areas(),
            )
        else:
            predictions = reports.write_predictions(run, scored, verified_prediction)
            run.write(
                "errors", compute_classification_errors(predictions, by=["split"])
            )
        return predictions


def deposit_svm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct call with its split, and its margin and prediction from a linear SVM."""
    return _run_on_tables(spark, folder, "svm")


def deposit_logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct call with its split and its elastic-net logistic regression score."""
    return _run_on_tables(spark, folder, "logistic")


def deposit_boosted_trees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct call with its split and prediction from ten gradient-boosted trees."""
    return _run_on_tables(spark, folder, "boosted_trees")


def deposit_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct call with its split and prediction from a three-tree random forest."""
    return _run_on_tables(spark, folder, "forest")


def deposit_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct call with its split and prediction from a single decision tree."""
    return _run_on_tables(spark, folder, "tree")


def svm_descent_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights of a linear SVM fitted on all distinct calls."""
    fit = fit_svm(DEPOSIT.training_examples(DEPOSIT.lines(spark, folder)), _WIDTH)
    weights = fit.model.weights if fit.examples else ()
    rows = [(slot, weight, fit.iterations) for slot, weight in enumerate(weights)]
    return create_local_df(spark, rows, "slot int, weight double, rounds int")


def deposit_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a decision tree on all distinct calls and return its nodes, with counts for auditing."""
    examples = DEPOSIT.training_examples(DEPOSIT.lines(spark, folder), pinned=True)
    tree = trees.fit_trees(examples, _WIDTH, "line_id", "tree")
    return tree.nodes(spark) if tree else create_local_df(spark, [], trees.NODE_SCHEMA)


def deposit_model_comparison(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Compare the test error and ROC AUC of all five classifiers on the same split.

    The highest AUC is marked best. The result is empty unless both splits contain both classes.
    """
    schema = (
        "algorithm string, examples bigint, test_rows bigint, errors bigint, test_error double, "
        "roc_area double, is_best boolean"
    )
    deduplicated = DEPOSIT.training_examples(DEPOSIT.lines(spark, folder), pinned=True)
    examples = with_split(deduplicated, "line_id", TRAIN_TEST_RATIOS, seed)
    row_counts = [
        row["count"] for row in examples.groupBy("split", "label").count().collect()
    ]
    if len(row_counts) < 4:
        return create_local_df(spark, [], schema)

    models = fit_classifiers(ALGORITHMS, examples.where(reports.IN_TRAIN), seed)
    scores = union_by_name(
        classify(model, examples.where(reports.IN_TEST)).selectExpr(
            f"{string_literal(algorithm)} AS algorithm", "label", "score", "prediction"
        )
        for algorithm, model in models.items()
    )
    scored = checkpoint_table(scores)
    roc_auc = (
        ClassificationCurves.of(scored, "score", ["algorithm"])
        .areas()
        .select("algorithm", "roc_area")
    )
    metrics = compute_classification_errors(scored, ["algorithm"]).join(
        roc_auc, "algorithm"
    )
    results = [
        (algorithm, sum(row_counts), *rest)
        for algorithm, *rest in sorted(metrics.collect())
    ]
    best = max(results, key=lambda result: result[-1])
    return create_local_df(
        spark, [(*result, result is best) for result in results], schema
    )


def deposit_model_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved model's predictions for all valid lines, before saving and after loading.

    The models are fitted on all distinct calls. The result is empty unless both classes occur.
    """
    calls, label_stats = pin_measuring(
        DEPOSIT.compact(DEPOSIT.lines(spark, folder)),
        both_occur="min(label) < max(label)",
    )
    if not label_stats["both_occur"]:
        calls = calls.limit(0)
    examples = DEPOSIT.with_features(
        checkpoint_table(deduplicate_with_counts(calls, "line_id"))
    )
    output = new_scratch_path(spark, "deposit-models")

    def reload_and_predict(algorithm: str, fitted: Model) -> DataFrame:
        loaded = _save_and_reload(spark, fitted, f"{output}/{algorithm}")
        scored = classify(
            loaded, classify(fitted, DEPOSIT.with_features(calls), "fitted_"), "loaded_"
        )
        return scored.selectExpr(
            f"{string_literal(algorithm)} AS algorithm",
            "line_id",
            "label",
            "fitted_prediction",
            "loaded_prediction",
        )

    models = fit_classifiers(SAVED_ALGORITHMS, examples)
    return union_by_name(
        run_concurrently(
            spark, *(partial(reload_and_predict, *item) for item in models.items())
        )
    )


def _save_and_reload(spark: SparkSession, model: Model, folder: str) -> Model:
    """Save the model to ``folder`` and return the reloaded copy."""
    save_model(spark, folder, model)
    return load_model(spark, folder)


def _run_on_tables(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    return run_deposit_model(
        DEPOSIT.lines(spark, folder), new_scratch_path(spark, "deposit"), algorithm
    )
