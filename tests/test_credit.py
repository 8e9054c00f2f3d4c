"""Test the credit models against NumPy reference implementations."""

import math

import numpy as np
import pytest

from tablelearn.operators.sampling import TRAIN_VALIDATION_TEST_RATIOS
from tablelearn.plans import credit
from tablelearn.plans.datasets import CREDIT
from tablelearn.plans.feeds_sql import CREDIT_EXAMPLES, deduplicate_sql
from tests import brute_force
from tests.support import (
    JobOutput,
    assert_split_fractions,
    to_pandas_by_line_id,
    query_examples,
)


def test_gradient_descent_weights_match_numpy(spark, tables):
    _, labels, features = query_examples(deduplicate_sql(CREDIT_EXAMPLES), tables)
    weights, iterations = brute_force.fit_logistic_gd(features, labels, 10, 1e-6)
    result = (
        credit.logistic_descent_weights(spark, tables).toPandas().sort_values("slot")
    )
    assert result.weight.to_numpy() == pytest.approx(weights, abs=1e-7)
    assert set(result.rounds) == {iterations}


def test_job_scores_with_best_grid_search_model(spark, tables, tmp_path):
    ids, labels, features = query_examples(deduplicate_sql(CREDIT_EXAMPLES), tables)
    result = to_pandas_by_line_id(
        credit.run_credit_approval(CREDIT.lines(spark, tables), str(tmp_path))
    )
    assert (result.line_id == ids).all() and (result.label == labels).all()
    assert_split_fractions(result.split, TRAIN_VALIDATION_TEST_RATIOS)

    train, validation, test = (
        result.split.to_numpy() == name for name in TRAIN_VALIDATION_TEST_RATIOS
    )
    scores, losses = [], []
    for params in credit.PARAM_GRID:
        weights, _ = brute_force.fit_logistic_gd(
            features[train], labels[train], params.step, params.penalty
        )
        scores.append(
            brute_force.sigmoid(
                np.clip(brute_force.add_intercept_column(features) @ weights, -20, 20)
            )
        )
        losses.append(
            brute_force.log_loss(scores[-1][validation] + 1e-11, labels[validation])
        )
    best_scores = scores[np.argmin(losses)]
    assert result.probability.to_numpy() == pytest.approx(best_scores, abs=1e-7)
    assert (result.prediction == (best_scores > 0.5)).all()

    output = JobOutput(spark, tmp_path)
    reported_losses = [
        c["validation_log_loss"] for c in output.report("model")["candidates"]
    ]
    assert reported_losses == pytest.approx(losses)
    assert output.table("areas").first().roc_area == pytest.approx(
        brute_force.roc_area(best_scores[test], labels[test])
    )
    assert output.table("thresholds").count() == len(set(result.probability[test]))
    assert output.table("quarantine").count() > 0

    grid = credit.credit_grid_search(spark, tables).orderBy("step", "penalty").collect()
    assert [row.log_loss for row in grid] == pytest.approx(losses)
    assert [row.is_best for row in grid] == [i == np.argmin(losses) for i in range(4)]
    assert {row[2:5] for row in grid} == {(len(ids), train.sum(), validation.sum())}


def test_genetic_search_matches_or_beats_all_features_baseline(spark, small_tables):
    _, labels, features = query_examples(deduplicate_sql(CREDIT_EXAMPLES), small_tables)

    def compute_fitness(mask):
        selected = features[:, mask]
        negative_distances, positive_distances = (
            ((selected - selected[labels == y].mean(axis=0)) ** 2).sum(axis=1)
            for y in (0, 1)
        )
        return np.mean((positive_distances < negative_distances) == labels)

    history = (
        credit.genetic_feature_search(spark, small_tables)
        .orderBy("generation")
        .collect()
    )
    assert [row.generation for row in history] == list(range(100))
    for row in history:
        max_fitnesses = [entry.max_fitness for entry in history[: row.generation + 1]]
        assert (row.best_fitness, row.best_generation) == (
            max(max_fitnesses),
            np.argmax(max_fitnesses),
        )
        assert row.best_fitness == compute_fitness(row.best_mask)
        assert row.min_fitness <= row.mean_fitness <= row.max_fitness
        assert math.isclose(row.sum_fitness, 100 * row.mean_fitness)
    last_generation = history[-1]
    assert (last_generation.crossovers, last_generation.mutations) == pytest.approx(
        (2500, 47000), rel=0.1
    )
    assert last_generation.best_fitness >= compute_fitness([True] * 47)
