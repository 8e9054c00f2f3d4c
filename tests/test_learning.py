"""Tests for the learning operators on small inputs with known results and on degenerate inputs."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from tablelearn.functions.distributions import student_t_two_sided_p_value
from tablelearn.learning import clustering, elastic_net, polynomial
from tablelearn.learning.elastic_net import ElasticNetParams, fit_linear, fit_logistic
from tablelearn.learning.genetic import (
    GeneticParams,
    breed_next_generation,
    search_features,
)
from tablelearn.learning.least_squares import (
    infer_coefficients,
    infer_weighted_coefficients,
)
from tablelearn.learning.trees import ALGORITHMS, fit_trees
from tablelearn.operators.sampling import with_fold
from tablelearn.plans.score_logs import weighted_coefficient_inference
from tablelearn.runtime.frames import create_local_df
from tests import brute_force, made_up_tables
from tests.support import assert_same_rows, to_pandas_by_line_id, make_examples_df

FIVE_X = [[1], [2], [3], [4], [5]]
FIVE_Y = [2, 4, 5, 4, 5]


@pytest.fixture
def random():
    return np.random.default_rng(3)


def test_inference_matches_textbook_example(spark):
    slope, intercept = sorted(
        infer_coefficients(make_examples_df(spark, FIVE_X, FIVE_Y), 1).collect()
    )
    assert tuple(slope) == pytest.approx(
        (0, 0.6, 0.282843, 2.121320, 0.124027, 3), abs=1e-6
    )
    assert tuple(intercept) == pytest.approx(
        (1, 2.2, 0.938083, 2.345208, 0.100743, 3), abs=1e-6
    )


def test_inference_on_perfect_fit_collinear_and_underdetermined_data(spark, random):
    x = random.integers(0, 1000, (30, 2)) / 10
    perfect_fit = sorted(
        infer_coefficients(make_examples_df(spark, x, x @ [2, -1] + 5), 2).collect()
    )
    assert [term.estimate for term in perfect_fit] == pytest.approx([2, -1, 5])
    assert {term[2:5] for term in perfect_fit} == {(0, None, None)}
    for collinear in (x @ [0.3, 7], np.zeros(30), np.full(30, 0.1)):
        assert infer_coefficients(
            make_examples_df(spark, np.c_[x, collinear], x[:, 0] ** 2), 3
        ).isEmpty()
    assert infer_coefficients(make_examples_df(spark, x[:3], [1, 2, 4]), 2).isEmpty()


@pytest.mark.parametrize("t", [0, 0.3, -2, 5.5, 1e4])
def test_student_t_matches_closed_forms(t):
    assert student_t_two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi
    )
    assert student_t_two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t)
    )
    assert student_t_two_sided_p_value(t, 10**12) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2))
    )


@pytest.mark.parametrize(
    "net",
    [
        ElasticNetParams(),
        ElasticNetParams(0.1, 0.0),
        ElasticNetParams(0.05, 1.0, has_intercept=False),
    ],
)
@pytest.mark.parametrize("logistic", [False, True])
def test_elastic_net_matches_spark_ml(spark, random, logistic, net):
    x = random.normal(size=(200, 4)) + random.normal(size=(200, 1)) + 0.5
    y = x @ [2, 0, -1, 0.1] + random.normal(size=200)
    examples = make_examples_df(spark, x, y > 0 if logistic else y)
    estimator = LogisticRegression() if logistic else LinearRegression(solver="l-bfgs")
    estimator.setParams(
        regParam=net.penalty,
        elasticNetParam=net.l1_share,
        fitIntercept=net.has_intercept,
    )
    expected = estimator.fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    fit = fit_logistic if logistic else fit_linear
    model = fit(examples, 4, replace(net, max_iterations=None, tolerance=1e-14)).model
    assert model.weights == pytest.approx(tuple(expected.coefficients), abs=1e-4)
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-4)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("scale", [1e300, 1e-170])
@pytest.mark.parametrize("fit", [fit_linear, fit_logistic])
def test_fit_handles_feature_variance_overflow_and_underflow(spark, fit, scale):
    features = np.c_[FIVE_X, [-1, 0, 3, 2, 2]]
    labels = [0, 0, 1, 1, 1]
    params = ElasticNetParams(0.05, max_iterations=None)
    unscaled = fit(make_examples_df(spark, features, labels), 2, params).model
    scaled = fit(
        make_examples_df(spark, features * [1, scale], labels), 2, params
    ).model
    assert np.multiply(scaled.weights, [1, scale]) == pytest.approx(unscaled.weights)
    assert (
        scaled.intercept == pytest.approx(unscaled.intercept)
        and unscaled.weights[1] > 0
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_large_labels_give_finite_weights_and_correct_error_metrics(spark):
    examples = make_examples_df(spark, FIVE_X, np.multiply(FIVE_Y, 1e160))
    fit = fit_linear(examples, 1, ElasticNetParams())
    actual = (*fit.model.weights, fit.model.intercept, fit.rmse, fit.r2)
    assert actual == pytest.approx((0.6e160, 2.2e160, math.sqrt(0.48) * 1e160, 0.6))
    slope = min(infer_coefficients(examples, 1).collect())
    assert slope[1:4] == pytest.approx((0.6e160, 0.282843e160, 2.121320), rel=1e-5)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_monomial_overflow_is_reported_and_label_overflow_raises(spark, caplog):
    features = np.c_[FIVE_X, [1e100, 0, 0, 0, 0]]
    grid = [polynomial.Candidate(2, ElasticNetParams())]
    search = polynomial.cross_validate(
        make_examples_df(spark, features, FIVE_Y), 2, "line_id", grid
    )
    assert (
        search.fit.facts()["out_of_range"] == (4,)
        and "cannot be squared" in caplog.text
    )
    with pytest.raises(OverflowError, match="label"):
        large_labels_df = make_examples_df(spark, FIVE_X, np.multiply(FIVE_Y, 1e160))
        polynomial.cross_validate(large_labels_df, 1, "line_id", grid)


def test_stalled_fit_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr(elastic_net, "_MAX_HALVINGS", 2)
    monkeypatch.setattr(
        elastic_net, "_newton_step", lambda _, gradient, *args: (gradient, 1.0)
    )
    with pytest.raises(elastic_net.ConvergenceError):
        fit_logistic(
            make_examples_df(spark, FIVE_X, [0, 0, 1, 1, 1]), 1, ElasticNetParams()
        )


def test_weighted_inference_matches_normal_equations_per_group(spark, random):
    x = random.normal(size=(90, 2))
    noise = random.normal(size=90)
    weights = random.random(90)
    y = x @ [2, -1] + 5 + noise
    groups = ["a", "b", None] * 30
    weights[:9] = 0
    rows = zip(groups, *x.T, y, weights, strict=True)
    df = create_local_df(
        spark, rows, "name string, p double, q double, y double, w double"
    )
    actual = infer_weighted_coefficients(
        df.repartition(4), ["p", "q"], "y", "w", ["name"]
    ).collect()
    expected = []
    for offset, name in enumerate(groups[:3]):
        design = np.c_[x, np.ones(90)][offset::3]
        w = weights[offset::3]
        labels = y[offset::3]
        inverse = np.linalg.inv(design.T * w @ design)
        estimates = inverse @ (design.T * w) @ labels
        std_errors = np.sqrt(
            np.diag(inverse) * (w @ (labels - design @ estimates) ** 2) / 27
        )
        for term, (estimate, t) in enumerate(
            zip(estimates, estimates / std_errors, strict=True)
        ):
            expected.append(
                (
                    name,
                    term,
                    estimate,
                    std_errors[term],
                    t,
                    student_t_two_sided_p_value(t, 27),
                    27,
                )
            )
    assert_same_rows(actual, expected)


def test_calibration_regression_handles_invalid_and_degenerate_scores(spark, tmp_path):
    textbook_rows = zip(
        [1, 2, 3, 4, 5], FIVE_Y, [None, math.nan, -math.inf, 1, 1], strict=True
    )
    scores_by_model = {
        1: [*textbook_rows, (9, 9, -1), (math.nan, 1, 1), (1, None, 1)],
        2: [(0.3, 0.1, 2), (0.7, 0.1, 1), (5, 9, 0)],
        3: [(0.3, 1, 1), (0.3, 2, 1), (0.7, 3, 0)],
        4: [(1, 1, 1), (2, 3, 1)],
        5: [(1, 1, 0), (2, 3, 0), (3, 3, 0)],
    }
    rows = [
        (0, model_id, None, *row)
        for model_id, scores in scores_by_model.items()
        for row in scores
    ]
    data_dir = made_up_tables.write(tmp_path, regression_scores=rows)
    assert sorted(
        map(tuple, weighted_coefficient_inference(spark, data_dir).collect())
    ) == [
        pytest.approx((1, 0, 0.6, 0.282843, 2.121320, 0.124027, 3), abs=1e-6),
        pytest.approx((1, 1, 2.2, 0.938083, 2.345208, 0.100743, 3), abs=1e-6),
        (2, 0, 0, 0, None, None, 1),
        (2, 1, 0.1, 0, None, None, 1),
    ]


def test_forest_handles_empty_bootstrap_samples(spark):
    example = make_examples_df(spark, [[1]], [0])
    for seed in range(3):
        forest = fit_trees(example, 1, "line_id", "forest", seed)
        assert forest.classify(example).select("score", "prediction").collect() == [
            (0, 0)
        ]


def test_elastic_net_handles_more_features_than_rows_and_constant_columns(
    spark, random
):
    x = np.c_[random.normal(size=(4, 9)), np.full(4, 0.1)]
    y = random.normal(size=4) * 10
    model = fit_linear(make_examples_df(spark, x, y), 10, ElasticNetParams()).model
    assert (
        brute_force.relative_objective_improvement(
            x, y, model.weights, model.intercept, False
        )
        > 0.999
    )
    assert model.weights[-1] == 0
    constant_fit = fit_linear(
        make_examples_df(spark, x, [0.1] * 4), 10, ElasticNetParams()
    )
    assert (
        set(constant_fit.model.weights),
        constant_fit.model.intercept,
        constant_fit.r2,
    ) == ({0}, 0.1, None)


@pytest.mark.parametrize("rows", [90, 900])
def test_one_pass_cross_validation_equals_refitting_every_fold(spark, random, rows):
    x = random.normal(size=(rows, 2))
    examples = with_fold(
        make_examples_df(spark, x, x[:, 0] * x[:, 1] + random.normal(size=rows) / 9),
        "line_id",
        3,
    )
    grid = [
        polynomial.Candidate(degree, ElasticNetParams(0.01, 0.5, degree != 3))
        for degree in (1, 2, 3)
    ]
    search = polynomial.cross_validate(examples, 2, "line_id", grid, folds=3)
    for candidate in grid:
        expanded = polynomial.with_monomials(examples, candidate.degree).selectExpr(
            "fold", "label", "monomials AS features"
        )
        num_features = polynomial.monomial_count(2, candidate.degree)
        fold_rmses = []
        for fold in range(3):
            model = fit_linear(
                expanded.where(f"fold != {fold}"), num_features, candidate.net
            ).model
            residuals = (
                model.regress(expanded.where(f"fold = {fold}")).toPandas().residual
            )
            fold_rmses.append(math.sqrt((residuals**2).mean()))
        assert search.mean_rmse[candidate] == pytest.approx(np.mean(fold_rmses))
    assert search.best.degree > 1


@pytest.mark.parametrize("label", [0, 1])
def test_classifiers_handle_single_class_training_data(spark, label):
    examples = make_examples_df(spark, FIVE_X, [label] * 5)
    models = [fit_trees(examples, 1, "line_id", algorithm) for algorithm in ALGORITHMS]
    for model in [*models, fit_logistic(examples, 1, ElasticNetParams()).model]:
        assert set(model.classify(examples).toPandas().prediction) == {label}


def test_forest_uses_majority_vote_and_is_independent_of_partitioning(spark, random):
    x = random.normal(size=(400, 4))
    examples = make_examples_df(spark, x, x.sum(axis=1) + random.normal(size=400) > 0)
    forest = fit_trees(examples, 4, "line_id", "forest")
    vectors = examples.withColumn("features", array_to_vector("features"))
    votes = sum(
        to_pandas_by_line_id(
            tree.transform(vectors).select("line_id", "prediction")
        ).prediction
        for tree in forest.fitted.trees
    )
    result = to_pandas_by_line_id(forest.classify(examples))
    assert (result.prediction == (votes >= 2)).all()
    assert (result.prediction != (result.score > 0.5)).any()
    refit_forest = fit_trees(
        examples.orderBy("label").repartition(5), 4, "line_id", "forest"
    )
    assert (
        to_pandas_by_line_id(refit_forest.classify(examples)).score == result.score
    ).all()


def test_crossover_swaps_tails_and_selection_follows_fitness(random):
    masks = np.array(
        [[False] * 8, [True] * 8, [True, False] * 4, [False, True] * 4] * 25
    )
    params = GeneticParams(crossover_chance=1, mutation_chance=0)
    children, crossovers, mutations = breed_next_generation(
        masks, np.tile([1.0, 1.0, 0, 0], 25), params, random
    )
    assert (crossovers, mutations) == (50, 0)
    assert set(np.count_nonzero(np.diff(children), axis=1)) == {0, 1}
    assert set(children[:50].sum(axis=1) + children[50:].sum(axis=1)) <= {0, 8, 16}


def test_genetic_search_returns_no_rows_for_single_class_data(spark):
    assert search_features(
        make_examples_df(spark, FIVE_X, [1] * 5), 1, GeneticParams()
    ).isEmpty()


@pytest.mark.parametrize("method", [clustering.kmeans, clustering.bisecting_kmeans])
def test_clustering_recovers_separated_groups_and_caps_k_at_distinct_points(
    spark, random, method
):
    groups = random.integers(0, 3, 90)
    examples = make_examples_df(
        spark,
        np.array([[0, 0], [30, 0], [0, 9]])[groups] + random.random((90, 2)),
        groups,
    )
    with clustering.cache_weighted_points(examples, "features") as points:
        model = method(points, 3)
    result = model.with_cluster(examples, "features").toPandas()
    assert (
        len(set(zip(result.label, result.cluster, strict=True)))
        == result.cluster.nunique()
        == 3
    )
    assert model.cost == pytest.approx(result.squared_distance.sum())

    with clustering.cache_weighted_points(examples, "array(label / 10)") as points:
        model = method(points, 6)
    assert (sorted(model.centres.ravel()), model.cost) == ([0, 0.1, 0.2], 0)


def test_nearest_centre_searches_all_tiles(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CENTRES_PER_TILE", 2)
    monkeypatch.setattr(clustering, "VECTORS_PER_BLOCK", 2)
    centres = create_local_df(
        spark,
        [(centre_id, [x]) for centre_id, x in enumerate([1.0, 9.0, 3.0, 1.0, 5.0])],
        "centre_id int, centre array<double>",
    )
    result = to_pandas_by_line_id(
        clustering.with_nearest_centre(
            make_examples_df(spark, FIVE_X, FIVE_Y), "features", centres
        )
    )
    assert list(result.centre_id) == [0, 0, 2, 2, 4]
    assert list(result.squared_distance) == [0, 1, 0, 1, 0]


def test_power_iteration_separates_two_cliques(spark):
    cliques = [range(4), range(4, 12)]
    edges = [(i, j, 1.0) for clique in cliques for i in clique for j in clique if i < j]
    similarities = create_local_df(
        spark, [*edges, (3, 4, 0.01)], "i int, j int, weight double"
    )
    assignments = dict(
        clustering.power_iteration(similarities, "weight", k=2, iterations=5).collect()
    )
    assert sorted(
        tuple({assignments[member] for member in clique}) for clique in cliques
    ) == [(0,), (1,)]
