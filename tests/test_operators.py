"""Tests for sampling, encoding, curve, similarity and graph operators on small known cases."""

import math
from collections import Counter

import numpy as np
import pytest

from tablelearn.functions.numeric import cosine_to_angular
from tablelearn.operators import graph, sampling
from tablelearn.operators.curves import ClassificationCurves, downsample_roc_curves
from tablelearn.operators.one_hot import CategoricalField, FeatureLayout, NumericField
from tablelearn.operators.similarity import compute_sparse_cosines
from tablelearn.operators.statistics import compute_pearson_correlations
from tablelearn.plans import flights, ratings, ratings_sql, score_logs, score_logs_sql
from tablelearn.plans.flight_graph import FlightGraph, build_edges
from tablelearn.runtime.frames import create_local_df
from tablelearn.sources.tables import SCHEMAS, read_table
from tests import made_up_tables
from tests.made_up_tables import make_flight
from tests.support import get_executed_plan, run_sql, settings

# Includes a duplicate flight, parallel edges and a destination-only airport.
SEVEN_FLIGHTS = [
    *[make_flight(1, "BOS", 2, 2600, delay) for delay in (10, 10, 0)],
    make_flight(1, "BOS", 3, 950, -5),
    make_flight(3, "ATL", 2, 1950, 20),
    make_flight(2, "LAX", 1, 2600, -3),
    make_flight(3, "ATL", 4, 2140, 7),
]


@pytest.fixture(scope="module")
def four_airports(spark):
    return FlightGraph.of(create_local_df(spark, SEVEN_FLIGHTS, SCHEMAS["flights"]))


def collect_last_column(df):
    return [row[-1] for row in df.orderBy(df.columns[0]).collect()]


def test_pagerank_of_a_known_graph(four_airports):
    ranks = four_airports.pagerank()
    assert collect_last_column(ranks) == pytest.approx(
        [0.40394, 0.44265, 0.26445, 0.21375], abs=1e-5
    )
    assert sum(collect_last_column(graph.normalise_ranks(ranks))) == pytest.approx(4)


@pytest.mark.parametrize(
    ("source", "max_legs", "fares"),
    [
        (3, None, [327.5, 147.5, 0, 157]),
        (3, 1, [math.inf, 147.5, 0, 157]),
        (3, 0, [math.inf, math.inf, 0, math.inf]),
        (9, None, [math.inf] * 4),
    ],
)
def test_cheapest_fares_of_a_known_graph(four_airports, source, max_legs, fares):
    assert collect_last_column(four_airports.cheapest_fares(source, max_legs)) == fares


def test_pagerank_converges_within_tolerance_on_five_vertex_cycle(spark):
    edges = [*((n, (n + 1) % 5) for n in range(5)), (5, 0)]
    transition_matrix = np.zeros((6, 6))
    for source, target in edges:
        transition_matrix[target, source] = 0.85
    ranks = graph.pagerank_until_convergence(
        create_local_df(spark, edges, "src int, dst int"), 0.05
    )
    assert collect_last_column(ranks) == pytest.approx(
        np.linalg.solve(np.eye(6) - transition_matrix, [0.15] * 6), rel=0.05
    )


def test_feature_layout_rejects_overlapping_and_out_of_range_slots():
    with pytest.raises(ValueError, match=r"slots \[1\] have more than one meaning"):
        FeatureLayout(
            3,
            [
                CategoricalField("job", 0, ["admin", "management"]),
                NumericField("balance", 1),
            ],
        )
    with pytest.raises(ValueError, match="outside"):
        FeatureLayout(1, [NumericField("balance", 1)])


def test_split_depends_only_on_key_and_seed(spark):
    def collect_splits(ids_df, seed):
        return dict(
            sampling.with_split(
                ids_df, "id", {"a": 3, "never": 0, "b": 1}, seed
            ).collect()
        )

    baseline = collect_splits(spark.range(4000), seed=1)
    assert (
        collect_splits(spark.range(1000, 2000).repartition(7), seed=1).items()
        <= baseline.items()
    )
    assert collect_splits(spark.range(4000), seed=2) != baseline
    assert Counter(baseline.values()) == pytest.approx({"a": 3000, "b": 1000}, abs=130)


def test_duplicate_flights_are_sampled_independently_and_deterministically(
    spark, tmp_path
):
    rows = [make_flight(1, "BOS", 2, 5, 0)] * 20_000 + [
        make_flight(None, None, 2, n, 0) for n in range(20_000)
    ]
    data_dir = made_up_tables.write(tmp_path, flights=rows)
    sample = flights.flight_sample_fraction(spark, data_dir).collect()
    sizes = Counter((row.fraction, row.origin_code) for row in sample)
    for fraction in (5e-5, 0.01):
        for code in ("BOS", None):
            assert (
                abs(sizes[fraction, code] - 20_000 * fraction)
                <= 5 * math.sqrt(20_000 * fraction) + 3
            )
    assert {row[1:] for row in sample} <= set(rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert Counter(
            flights.flight_sample_fraction(spark, data_dir).collect()
        ) == Counter(sample)


def test_edge_sample_has_exact_size_and_is_independent_of_row_order(spark, odd_tables):
    edges = build_edges(
        read_table(spark, odd_tables, "flights").orderBy("dist").repartition(3)
    ).drop("flights")
    sample = flights.edge_sample_n(spark, odd_tables).collect()
    assert len(set(sample)) == 5 and sample == sampling.sample_rows(edges, 5).collect()
    assert sample != flights.edge_sample_n(spark, odd_tables, seed=1).collect()
    assert sorted(
        flights.edge_sample_n(spark, odd_tables, count=999).collect()
    ) == sorted(edges.collect())


def test_auc_metrics_of_a_known_ranking(spark):
    rows = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.2, 1), (0.1, 0)]
    areas = (
        ClassificationCurves.of(
            create_local_df(spark, rows, "score double, label int"), "score"
        )
        .areas()
        .first()
    )
    assert tuple(areas) == pytest.approx((3, 3, 0.611111, 0.627778, 0.544444), abs=1e-6)


def test_curves_store_each_score_once_and_round_trip_exactly(spark):
    scores = [None, float("nan"), float("inf"), 0.1, 0.1, 0.0, -0.0, -5e-324]
    df = create_local_df(
        spark, [(score, 1) for score in scores], "score double, label int"
    )
    points = ClassificationCurves.of(df, "score").points
    counts = {repr(point.threshold): point.ones for point in points.collect()}
    assert counts == {"None": 1, "nan": 1, "inf": 1, "0.1": 2, "0.0": 2, "-5e-324": 1}
    rdd_scans = [
        line for line in get_executed_plan(points).splitlines() if "ExistingRDD" in line
    ]
    assert rdd_scans and not any("threshold" in line for line in rdd_scans)


def test_binned_roc_curves_keep_a_subset_of_exact_points_and_approximate_auc(
    spark, tables
):
    exact_curves = (
        run_sql(score_logs_sql.ROC_CURVES, tables)
        .to_pandas()
        .set_index(["model_id", "threshold"])
    )
    areas = (
        run_sql(score_logs_sql.CURVE_AREAS, tables).to_pandas().set_index("model_id")
    )
    binned = (
        score_logs.roc_curve_binned(spark, tables).toPandas().sort_values("point_no")
    )
    assert set(binned.model_id) == set(
        areas.query("positives > 0 and negatives > 0").index
    )
    for model_id, curve in binned.groupby("model_id"):
        assert (
            list(curve.point_no) == list(range(len(curve))) and 3 <= len(curve) <= 202
        )
        assert curve[["fpr", "tpr"]].iloc[[0, -1]].to_numpy().tolist() == [
            [0, 0],
            [1, 1],
        ]
        interior = curve[1:-1].join(
            exact_curves, ["model_id", "threshold"], rsuffix="_exact"
        )
        assert (np.diff(interior.threshold) < 0).all()
        assert (interior.fpr == interior.fpr_exact).all() and (
            interior.tpr == interior.tpr_exact
        ).all()
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            areas.roc_area[model_id], abs=0.005
        )


def test_sampled_cosines_approximate_exact_values(spark, tables):
    exact = run_sql(ratings_sql.COLUMN_COSINES, tables).to_pandas()
    joined = exact.merge(
        ratings.column_cosine_sampled(spark, tables).toPandas(), how="outer"
    )
    errors = (joined.cosine - joined.estimate.fillna(0)).abs()
    assert len(joined) == len(exact) and errors.mean() <= 0.02
    assert (errors <= joined.cosine / 2)[joined.cosine >= 0.1].mean() >= 0.9


def test_sampling_dense_columns_is_unbiased_at_any_scale(spark):
    entries = spark.range(40 * 3000).selectExpr(
        "id DIV 40 AS i", "id % 40 AS j", "pow(3, id % 40) AS val"
    )
    estimates = compute_sparse_cosines(entries, threshold=0.5).toPandas().cosine
    assert len(estimates) == 40 * 39 / 2 and estimates.std() > 0.02
    assert estimates.mean() == pytest.approx(1, abs=0.05)


def test_angular_similarity_and_distance_range_from_zero_to_one(spark):
    cosines = create_local_df(spark, [(0.0,), (0.5,), (1 + 1e-15,)], "cosine double")
    angles = cosines.selectExpr(
        cosine_to_angular("cosine"), cosine_to_angular("cosine", as_distance=True)
    ).collect()
    assert np.array(angles) == pytest.approx(np.array([[0, 1], [2 / 3, 2 / 3], [1, 0]]))


def test_correlations_are_numerically_stable_with_large_offset(spark):
    df = spark.range(30_000, numPartitions=5).selectExpr(
        "array(1e12 + id % 7, -(id % 7), 0.1D) AS x"
    )
    matrix = {
        (row.i, row.j): row.correlation
        for row in compute_pearson_correlations(df, "x", 3).collect()
    }
    assert matrix[0, 1] == pytest.approx(-1, abs=1e-7)
    assert matrix[0, 2] is None and matrix[2, 2] == 1


def test_downsampled_roc_preserves_auc_when_scores_fall_in_one_bin(spark):
    scores_df = spark.range(2000).selectExpr(
        "0.6D + id / 1e12 AS probability", "int(id * 7 % 1000 < id / 2) AS label"
    )
    curve = downsample_roc_curves(scores_df).toPandas().sort_values("point_no")
    exact_auc = (
        ClassificationCurves.of(scores_df, "probability").areas().first().roc_area
    )
    assert len(curve) <= 202 and exact_auc > 0.7
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(exact_auc, abs=0.005)


def test_degrees_can_count_flights_instead_of_edges(spark, four_airports):
    flights_df = create_local_df(spark, SEVEN_FLIGHTS, SCHEMAS["flights"])
    per_flight_graph = FlightGraph.of(flights_df, edge_per_flight=True)
    for flight_graph, degrees in (
        (four_airports, [3, 1, 2, 0]),
        (per_flight_graph, [4, 1, 2, 0]),
    ):
        assert (
            collect_last_column(
                flight_graph.airports().select("airport_id", "out_degree")
            )
            == degrees
        )
