"""Tests for the side outputs of the scoring, ingest, ranking and clustering jobs."""

import pytest

from tablelearn.learning import clustering
from tablelearn.plans import (
    feeds_sql,
    flight_jobs,
    movie_clusters,
    movies,
    saved_models,
)
from tablelearn.sources.feeds import MOVIE_FEED, read_feed
from tablelearn.sources.tables import read_table
from tests.support import JobOutput, assert_matches_sql


@pytest.mark.parametrize(
    ("job", "datasets", "faults"),
    [
        (
            saved_models.run_classifier_scoring,
            saved_models.CLASSIFICATION_DATASETS,
            {-1: "not_finite", 0: "not_finite", 6: "not_finite", 9: "wrong_width"},
        ),
        (
            saved_models.run_regression_scoring,
            saved_models.REGRESSION_DATASETS,
            {12: "wrong_width", 15: "wrong_width"},
        ),
    ],
)
def test_invalid_models_are_reported_and_skipped(
    spark, odd_tables, tmp_path, job, datasets, faults
):
    inputs = [(dataset, dataset.lines(spark, odd_tables)) for dataset in datasets]
    scores = job(inputs, read_table(spark, odd_tables, "saved_models"), str(tmp_path))
    invalid_models = JobOutput(spark, tmp_path).table("unusable_models")
    assert dict(invalid_models.select("model_id", "fault").collect()) == faults
    assert not faults.keys() & set(scores.toPandas().model_id)


def test_catalog_ingest_quarantines_rejected_lines(spark, odd_tables, tmp_path):
    lines = read_feed(spark, odd_tables, MOVIE_FEED)
    catalog = movies.run_catalog_ingest(lines, str(tmp_path))
    quarantine = (
        JobOutput(spark, tmp_path)
        .table("catalog/status=quarantined")
        .select("rejection.*")
    )
    rejected_lines_sql = (
        f"SELECT * FROM ({feeds_sql.REJECTED_LINES}) WHERE feed = 'movie'"
    )
    assert_matches_sql(quarantine, rejected_lines_sql, odd_tables)
    assert catalog.toPandas().copies.sum() + quarantine.count() == lines.count()


def test_ranking_reports_top_five_airports_with_non_null_code(
    spark, tiny_tables, tmp_path
):
    flights = read_table(spark, tiny_tables, "flights")
    ranks = flight_jobs.run_airport_ranking(flights, str(tmp_path)).toPandas()
    top_airports = JobOutput(spark, tmp_path).report("top_ranks")["airports"]
    expected = ranks.dropna().nlargest(5, "pagerank").code
    assert [(row["place"], row["code"]) for row in top_airports] == list(
        enumerate(expected, start=1)
    )


def test_clustering_reports_centres_sizes_and_cost(spark, tiny_tables, tmp_path):
    catalog = movies.read_movies(spark, tiny_tables)
    result = movie_clusters.run_movie_clustering(
        catalog, str(tmp_path), clustering.kmeans, 3
    )
    assignments = result.toPandas()
    report = JobOutput(spark, tmp_path).report("clustering")
    assert list(map(len, report["centres"])) == [19] * 3
    assert report["sizes"] == list(assignments.groupby("cluster").size())
    assert report["cost"] == pytest.approx(assignments.squared_distance.sum())
