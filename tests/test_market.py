"""Tests for splitting and modelling daily market data."""

import numpy as np
import pytest

from tablelearn.operators.sampling import TRAIN_VALIDATION_TEST_RATIOS
from tablelearn.plans import market, market_sql
from tablelearn.plans.datasets import MARKET
from tablelearn.plans.feeds_sql import MARKET_EXAMPLES
from tests import brute_force
from tests.support import (
    JobOutput,
    assert_matches_sql,
    assert_split_fractions,
    to_pandas_by_line_id,
    query_examples,
)


def test_split_ratios_hold_per_label_and_id_range(spark, small_tables):
    ids, labels, _ = query_examples(MARKET_EXAMPLES, small_tables)
    result = to_pandas_by_line_id(market.random_split(spark, small_tables))
    assert (result.line_id == ids).all() and (result.label == labels).all()
    for group in (
        result,
        result[labels == 0],
        result[labels == 1],
        result[:500],
        result[-500:],
    ):
        assert_split_fractions(group.split, TRAIN_VALIDATION_TEST_RATIOS)


def test_converged_weights_match_reference_solution(spark, tables):
    _, labels, features = query_examples(MARKET_EXAMPLES, tables)
    expected = np.append(*brute_force.fit_elastic_net(features, labels, logistic=True))
    result = (
        market.logistic_elastic_net_weights(spark, tables)
        .toPandas()
        .sort_values("term")
    )
    assert result.weight.to_numpy() == pytest.approx(expected, abs=1e-5)
    assert ((result.weight == 0) == (expected == 0)).all()


def test_job_reports_model_fit_roc_auc_and_volume_series(spark, small_tables, tmp_path):
    _, labels, features = query_examples(MARKET_EXAMPLES, small_tables)
    result = to_pandas_by_line_id(
        market.run_market_direction(MARKET.lines(spark, small_tables), str(tmp_path))
    )
    output = JobOutput(spark, tmp_path)
    report = output.report("model")
    model = report["weights"], report["intercept"]
    is_train = result.split == "train"
    assert (
        brute_force.relative_objective_improvement(
            features[is_train], labels[is_train], *model, logistic=True
        )
        > 0.9
    )
    assert len(report["objective_history"]) == report["iterations"] + 1 <= 11
    assert result.probability.to_numpy() == pytest.approx(
        brute_force.sigmoid(features @ model[0] + model[1])
    )
    for metrics in output.table("areas").collect():
        split_rows = result[result.split == metrics.split]
        assert metrics.roc_area == pytest.approx(
            brute_force.roc_area(split_rows.probability.to_numpy(), split_rows.label)
        )
    assert_matches_sql(
        output.table("volume_series"), market_sql.VOLUME_SERIES, small_tables
    )
