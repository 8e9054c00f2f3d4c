"""Test term deposit classifiers for exact results where possible and for held-out accuracy."""

from xml.etree import ElementTree

import numpy as np
import pytest

from tablelearn.operators.sampling import TRAIN_TEST_RATIOS
from tablelearn.plans import deposit_models
from tablelearn.plans.datasets import DEPOSIT
from tablelearn.plans.feeds_sql import DEPOSIT_EXAMPLES, deduplicate_sql
from tablelearn.storage.models import load_model
from tests import brute_force
from tests.support import (
    JobOutput,
    assert_split_fractions,
    to_pandas_by_line_id,
    query_examples,
)

ERROR_LIMITS = {"boosted_trees": 0.16, "tree": 0.18, "forest": 0.3}


def run_job(spark, input_dir, output_dir, algorithm):
    """Run a deposit model job and return its predictions, features, labels and training mask."""
    ids, labels, features = query_examples(deduplicate_sql(DEPOSIT_EXAMPLES), input_dir)
    result = to_pandas_by_line_id(
        deposit_models.run_deposit_model(
            DEPOSIT.lines(spark, input_dir), str(output_dir), algorithm
        )
    )
    assert (result.line_id == ids).all() and (result.label == labels).all()
    assert_split_fractions(result.split, TRAIN_TEST_RATIOS)
    return result, features, labels, result.split.to_numpy() == "train"


def test_svm_weights_match_numpy(spark, tables):
    _, labels, features = query_examples(deduplicate_sql(DEPOSIT_EXAMPLES), tables)
    weights, iterations = brute_force.fit_svm_gd(features, labels)
    result = (
        deposit_models.svm_descent_weights(spark, tables).toPandas().sort_values("slot")
    )
    assert result.weight.to_numpy() == pytest.approx(weights, abs=1e-8)
    assert set(result.rounds) == {iterations}


def test_svm_job_saves_and_exports_model(spark, tiny_tables, tmp_path):
    result, features, labels, train = run_job(spark, tiny_tables, tmp_path, "svm")
    weights, _ = brute_force.fit_svm_gd(features[train], labels[train])
    margins = features @ weights
    assert result.margin.to_numpy() == pytest.approx(margins)
    assert (result.prediction == (margins > 0)).all()

    output = JobOutput(spark, tmp_path)
    assert output.table("areas").first().roc_area == pytest.approx(
        brute_force.roc_area(margins[~train], labels[~train])
    )
    saved_model = load_model(spark, f"{tmp_path}/models/svm")
    pmml_terms = ElementTree.fromstring(output.text("model.pmml")).findall(
        ".//{*}NumericPredictor"
    )
    assert (
        tuple(float(term.get("coefficient")) for term in pmml_terms)
        == saved_model.weights
    )
    assert saved_model.weights == pytest.approx(weights)


def test_logistic_job_approaches_minimum_objective(spark, small_tables, tmp_path):
    result, features, labels, train = run_job(spark, small_tables, tmp_path, "logistic")
    output = JobOutput(spark, tmp_path)
    report = output.report("model")
    model = report["weights"], report["intercept"]
    assert report["iterations"] <= 10
    assert (
        brute_force.relative_objective_improvement(
            features[train], labels[train], *model, logistic=True
        )
        > 0.9
    )
    assert result.probability.to_numpy() == pytest.approx(
        brute_force.sigmoid(features @ model[0] + model[1])
    )
    assert {row.split for row in output.table("areas").collect()} == {"train", "test"}
    assert output.table("quarantine").where("reason = 'header'").isEmpty()


@pytest.mark.parametrize("algorithm", ERROR_LIMITS)
def test_tree_jobs_meet_held_out_error_limits(spark, small_tables, tmp_path, algorithm):
    result, _, labels, train = run_job(spark, small_tables, tmp_path, algorithm)
    error_rate = np.mean((result.prediction != labels)[~train])
    assert error_rate < ERROR_LIMITS[algorithm]
    output = JobOutput(spark, tmp_path)
    assert output.table("errors").where(
        "split = 'test'"
    ).first().error_rate == pytest.approx(error_rate)
    rules = load_model(spark, f"{tmp_path}/models/{algorithm}").rules(
        DEPOSIT.layout.names()
    )
    assert output.text("rules.txt") == rules and "If (poutcome=" in rules


def test_tree_rules_are_consistent_with_training_data(spark, small_tables):
    _, labels, features = query_examples(
        deduplicate_sql(DEPOSIT_EXAMPLES), small_tables
    )
    nodes = {
        node.node_id: node
        for node in deposit_models.deposit_tree_rules(spark, small_tables).collect()
    }
    masks_by_node = {1: np.ones(len(labels), dtype=bool)}
    num_errors = 0
    for node_id, node in sorted(nodes.items()):
        node_mask = masks_by_node.pop(node_id)
        positive_rate = labels[node_mask].mean()
        assert (node.examples, node.ones) == (node_mask.sum(), labels[node_mask].sum())
        assert (node.gini, node.prediction) == pytest.approx(
            (2 * positive_rate * (1 - positive_rate), float(positive_rate > 0.5))
        )
        if node.slot is None:
            num_errors += np.sum(labels[node_mask] != node.prediction)
            continue
        left_mask = features[:, node.slot] <= node.threshold
        masks_by_node |= {
            2 * node_id: node_mask & left_mask,
            2 * node_id + 1: node_mask & ~left_mask,
        }
        children = nodes[2 * node_id], nodes[2 * node_id + 1]
        assert (
            sum(child.gini * child.examples for child in children)
            < node.gini * node.examples
        )
    assert not masks_by_node and max(nodes) < 2**6
    assert num_errors / len(labels) < 0.15


def test_comparison_marks_highest_roc_auc_as_best(spark, small_tables):
    rows = deposit_models.deposit_model_comparison(spark, small_tables).collect()
    assert sorted(row.algorithm for row in rows) == sorted(deposit_models.ALGORITHMS)
    for row in rows:
        assert abs(row.test_rows - 0.2 * row.examples) < 2 * row.examples**0.5
        assert row.test_error == pytest.approx(row.errors / row.test_rows)
        assert row.test_error < ERROR_LIMITS.get(row.algorithm, 1)
        assert row.roc_area > 0.75
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.roc_area)
    ]


def test_reloaded_models_reproduce_predictions(spark, small_tables):
    ids, labels, features = query_examples(DEPOSIT_EXAMPLES, small_tables)
    _, distinct_labels, distinct_features = query_examples(
        deduplicate_sql(DEPOSIT_EXAMPLES), small_tables
    )
    result = to_pandas_by_line_id(
        deposit_models.deposit_model_reload(spark, small_tables)
    )
    assert (result.fitted_prediction == result.loaded_prediction).all()
    for algorithm, limit in ERROR_LIMITS.items():
        rows = result[result.algorithm == algorithm]
        assert (rows.line_id == ids).all()
        assert np.mean(rows.loaded_prediction != labels) < limit
    weights, _ = brute_force.fit_svm_gd(distinct_features, distinct_labels)
    assert (
        result[result.algorithm == "svm"].loaded_prediction == (features @ weights > 0)
    ).all()


def test_rejects_unknown_algorithm(spark, tiny_tables, tmp_path):
    with pytest.raises(ValueError, match="unknown algorithm"):
        deposit_models.run_deposit_model(
            DEPOSIT.lines(spark, tiny_tables), str(tmp_path), "guess"
        )
