"""Tests for queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from math import exp, log, nan

import pytest

from tablelearn.plans import (
    feeds,
    flight_jobs,
    flights,
    housing,
    ratings,
    saved_models,
    score_logs,
)
from tablelearn.sources.tables import read_table
from tablelearn.streaming.classifier_metrics import compute_daily_metrics
from tests import made_up_tables
from tests.made_up_tables import make_flight
from tests.support import assert_same_rows

EVENING = datetime(2024, 3, 1, 23, 59)
MIDNIGHT = datetime(2024, 3, 2)


def make_housing_line(lstat, medv):
    return f"row,{'0,' * 12}{lstat},{medv}"


def make_market_line(lag, direction):
    return f"row,0,{lag},0,0,0,0,0,0,{direction}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    housing_lines = [
        make_housing_line(64, 10),
        make_housing_line(0.25, 20),
        make_housing_line(0.75, 30),
        make_housing_line(-3, 40),
        "bad",
    ]
    market_days = [(2, "Up"), (1, "Down"), (1, "Up"), (-1, "Down")]
    return made_up_tables.write(
        tmp_path_factory.mktemp("by-hand"),
        housing_lines=enumerate(housing_lines),
        market_lines=enumerate(make_market_line(*day) for day in market_days),
        flights=[
            *[make_flight(1, "BOS", 2, 2600, 0)] * 2,
            make_flight(1, "BOS", 2, 2600, 10),
            make_flight(1, "bos", 3, 1000, -5),
            make_flight(2, "LAX", 1, 2600, -1),
            make_flight(4, "BOS", 2, 50, 3),
            make_flight(5, "BOS", 2, None, 99),
        ],
        saved_models=[
            (1, "housing", "linear", [7.0] * 12 + [-2.0], 100.0),
            (2, "market", "logistic", [0.0, 1.0, 0, 0, 0, 0, 0], None),
            (3, "market", "logistic", [0.0] * 7, 0.0),
            (4, "market", "svm", [0.0, -1.0, 0, 0, 0, 0, 0], None),
            (5, "other", "linear", [1.0], 0.0),
        ],
        class_scores=[
            (1, 7, EVENING, 0.8, 1, 1),
            (2, 7, MIDNIGHT, 0.0, 0, 1),
            *[(3, 7, EVENING, 0.75, 1, 0)] * 2,
            *[
                (4, 7, EVENING, *invalid)
                for invalid in [(nan, 1, 1), (0.5, None, 1), (0.5, 1, -1)]
            ],
        ],
        regression_scores=[
            (1, 5, EVENING, *row)
            for row in [(2, 1, 3), (2, 2, None), (4, 6, nan), (nan, 1, 1)]
        ],
        matrix_entries=[
            *[("a", 0, 0, 0.5)] * 2,
            *[("a", 0, 1, 2), ("a", 1, 1, 3), ("a", 1, 0, nan)],
            *[
                ("b", 0, 0, 4),
                ("b", 1, 0, -2),
                ("b", 1, 1, 5),
                ("c", 0, 1, 6),
                ("c", 2, 2, 8),
            ],
        ],
    )


def softplus(margin):
    return log(1 + exp(margin))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (feeds.feature_matrix_shapes, [("housing", 4, 13), ("market", 4, 7)]),
        (flights.airport_code_lookup, [("BOS", 1, 3), ("BOS", 4, 1), ("BOS", 5, 1)]),
        (flights.flight_edge_totals, [(5, 3, 3, 3, 1, 3)]),
        (
            flight_jobs.flight_network_job,
            [
                (
                    4,
                    5,
                    3,
                    3,
                    3,
                    3,
                    99,
                    [1, 4],
                    "BOS",
                    1,
                    [2, 1, 3],
                    [1, 2, 4],
                    ["BOS", "LAX", "BOS"],
                )
            ],
        ),
        (
            housing.housing_regression_line,
            [(1, 0, 0.5, 3, 30.0, 99.0), (1, 63, 63.5, 1, 10.0, -27.0)],
        ),
        (
            ratings.matrix_multiply,
            [(0, 0, 0.0), (0, 1, 23.0), (1, 0, -12.0), (1, 1, 30.0), (2, 2, 4.0)],
        ),
        (score_logs.sums_of_squares, [(5, 3, 41.0, 5.0, 14.0, 3.0, 7.0, 1, 7.0)]),
        (
            saved_models.saved_model_ranking,
            [
                (
                    2,
                    "market",
                    4,
                    0.25,
                    0.875,
                    sum(map(softplus, (-2, 1, -1, -1))) / 4,
                    True,
                ),
                (3, "market", 4, 0.5, 0.5, log(2), False),
                (4, "market", 4, 0.75, 0.125, None, False),
            ],
        ),
    ],
)
def test_query_matches_hand_computed_result(spark, folder, query, expected):
    assert_same_rows(query(spark, folder).collect(), expected)


def test_daily_metrics(spark, folder):
    expected = [
        (7, date(2024, 3, 1), 3, 2 / 3, -(log(0.8) + 2 * log(0.25)) / 3),
        (7, date(2024, 3, 2), 1, 1.0, -log(1e-11)),
    ]
    assert_same_rows(
        compute_daily_metrics(read_table(spark, folder, "class_scores")).collect(),
        expected,
    )
