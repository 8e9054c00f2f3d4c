"""Test that exact queries match their DuckDB reference SQL in columns, types and rows."""

import pytest

from tablelearn.plans import (
    credit,
    credit_sql,
    deposit,
    deposit_sql,
    embeddings,
    embeddings_sql,
    feeds,
    feeds_sql,
    flight_jobs,
    flights,
    flights_sql,
    fuel,
    fuel_sql,
    housing,
    housing_sql,
    market,
    market_sql,
    movies,
    movies_sql,
    ratings,
    ratings_sql,
    saved_models,
    saved_models_sql,
    score_logs,
    score_logs_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    feeds.rejected_lines: feeds_sql.REJECTED_LINES,
    feeds.strip_header_lines: feeds_sql.LINES_WITHOUT_HEADERS,
    feeds.numeric_examples: feeds_sql.NUMERIC_EXAMPLES,
    feeds.column_statistics: feeds_sql.COLUMN_STATISTICS,
    feeds.feature_matrix_shapes: feeds_sql.FEATURE_MATRIX_SHAPES,
    credit.credit_one_hot_examples: credit_sql.SPARSE_EXAMPLES,
    deposit.deposit_ingest: deposit_sql.TYPED_CALLS,
    deposit.deposit_one_hot_examples: deposit_sql.DENSE_EXAMPLES,
    deposit.category_vocabulary: deposit_sql.CATEGORY_VOCABULARY,
    deposit.pearson_matrix: deposit_sql.PEARSON_CORRELATIONS,
    market.market_volume_series: market_sql.VOLUME_SERIES,
    housing.spearman_matrix: housing_sql.SPEARMAN_CORRELATIONS,
    housing.housing_regression_line: housing_sql.REGRESSION_LINES,
    fuel.polynomial_features: fuel_sql.QUADRATIC_MONOMIALS,
    saved_models.classifier_batch_scoring: saved_models_sql.CLASSIFIER_SCORES,
    saved_models.regression_residuals: saved_models_sql.RESIDUALS,
    saved_models.saved_model_ranking: saved_models_sql.MODEL_RANKING,
    saved_models.weighted_vector_sum: saved_models_sql.LOG_LOSS_GRADIENTS,
    score_logs.classification_error: score_logs_sql.CLASSIFICATION_ERRORS,
    score_logs.log_loss_vs_baseline: score_logs_sql.LOG_LOSSES,
    score_logs.threshold_metrics: score_logs_sql.THRESHOLD_METRICS,
    score_logs.roc_curve: score_logs_sql.ROC_CURVES,
    score_logs.pr_curve: score_logs_sql.PRECISION_RECALL_CURVES,
    score_logs.area_under_curves: score_logs_sql.CURVE_AREAS,
    score_logs.regression_metrics: score_logs_sql.REGRESSION_ERRORS,
    score_logs.sums_of_squares: score_logs_sql.SUMS_OF_SQUARES,
    movies.movie_catalog_ingest: movies_sql.CATALOG,
    movies.genre_totals: movies_sql.GENRE_TOTALS,
    movies.genre_cooccurrence: movies_sql.GENRE_COOCCURRENCES,
    movies.genre_angular_rows: movies_sql.GENRE_ANGLES,
    ratings.column_cosine: ratings_sql.COLUMN_COSINES,
    ratings.entries_to_rows: ratings_sql.ROW_VECTORS,
    ratings.matrix_multiply: ratings_sql.MATRIX_PRODUCT,
    ratings.transposed_matrix_vector: ratings_sql.TRANSPOSED_PRODUCT,
    embeddings.gram_matrix: embeddings_sql.GRAM_MATRIX,
    embeddings.clustering_cost: embeddings_sql.CLUSTERING_COSTS,
    flight_jobs.flight_network_job: flights_sql.NETWORK_SUMMARY,
    flights.flight_triplets: flights_sql.TRIPLETS,
    flights.airport_degrees: flights_sql.DEGREES,
    flights.top_degree_airports: flights_sql.TOP_DEGREE_AIRPORTS,
    flights.outgoing_distance: flights_sql.DISTANCE_BY_CODE,
    flights.route_punctuality: flights_sql.ROUTES,
    flights.flight_edge_totals: flights_sql.EDGE_TOTALS,
    flights.airport_code_lookup: flights_sql.BOSTON_IDS,
    flights.longest_edges_from: flights_sql.LONGEST_FROM_BOSTON,
    flights.top_edges_report: flights_sql.LONGEST_EDGES,
    flights.cheapest_fares: flights_sql.CHEAPEST_FARES,
    flight_jobs.airport_pagerank: flights_sql.PAGERANKS,
    flights.flight_one_hot: flights_sql.VOCABULARY_SLOTS,
}

# Queries that use a different code path for large tables.
SIZE_DEPENDENT = [
    deposit.category_vocabulary,
    market.market_volume_series,
    score_logs.roc_curve,
    score_logs.area_under_curves,
    housing.spearman_matrix,
    saved_models.regression_residuals,
    ratings.column_cosine,
    ratings.matrix_multiply,
    ratings.transposed_matrix_vector,
    flights.flight_triplets,
    flights.longest_edges_from,
    flights.flight_one_hot,
    flights.cheapest_fares,
    flight_jobs.airport_pagerank,
]

parametrize_queries = pytest.mark.parametrize("query", SQL_BY_QUERY)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, tiny_tables, query):
    assert_matches_sql(query(spark, tiny_tables), SQL_BY_QUERY[query], tiny_tables)


@parametrize_queries
def test_matches_sql_on_edge_case_rows(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_tables, query):
    assert_matches_sql(query(spark, empty_tables), SQL_BY_QUERY[query], empty_tables)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_matches_sql_on_large_table_code_path(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)
