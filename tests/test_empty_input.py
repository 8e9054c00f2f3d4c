"""Test empty input handling for queries that have no reference SQL."""

import pytest

from tablelearn.plans import (
    credit,
    deployment,
    deposit_models,
    embeddings,
    flights,
    fuel,
    housing,
    market,
    movie_clusters,
    movies,
    payments,
    ratings,
    score_logs,
)

QUERIES = [
    credit.credit_approval_job,
    credit.credit_grid_search,
    credit.genetic_feature_search,
    credit.logistic_descent_weights,
    deployment.model_deployment_job,
    deposit_models.deposit_forest_job,
    deposit_models.deposit_logistic_job,
    deposit_models.deposit_model_comparison,
    deposit_models.deposit_model_reload,
    deposit_models.deposit_svm_job,
    deposit_models.deposit_tree_rules,
    deposit_models.svm_descent_weights,
    embeddings.embedding_clustering_job,
    embeddings.pca_projection,
    flights.edge_sample_n,
    flights.flight_sample_fraction,
    fuel.fuel_economy_job,
    housing.coefficient_inference,
    housing.housing_model_summary,
    housing.housing_value_job,
    market.logistic_elastic_net_weights,
    market.market_direction_job,
    movie_clusters.movie_bisecting_kmeans,
    movie_clusters.movie_pca_kmeans,
    movie_clusters.principal_components,
    movies.genre_cosine_with_estimate,
    movies.power_iteration_clusters,
    payments.graphml_load_job,
    payments.graphml_pagerank,
    payments.graphml_vertex_upsert,
    ratings.column_clustering_job,
    ratings.column_cosine_sampled,
    score_logs.roc_curve_binned,
    score_logs.weighted_coefficient_inference,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_genre_summary_has_zero_counts_and_null_costs(spark, empty_tables):
    assert movies.movie_genre_job(spark, empty_tables).collect() == [
        (0,) * 5 + (None,) * 6
    ]


def test_cross_validation_candidates_have_null_rmse(spark, empty_tables):
    rows = fuel.fuel_cross_validation(spark, empty_tables).collect()
    assert [(row.examples, row.mean_rmse, row.is_best) for row in rows] == [
        (0, None, False)
    ] * 24
