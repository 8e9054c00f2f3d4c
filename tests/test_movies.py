"""Tests for movie catalogue similarity, PCA and clustering, and for embedding projections."""

import numpy as np
import pytest

from tablelearn.plans import (
    embeddings,
    embeddings_sql,
    movie_clusters,
    movies,
    movies_sql,
)
from tablelearn.sources.feeds import GENRES, MOVIE_FEED, read_feed
from tests import brute_force
from tests.support import JobOutput, assert_matches_sql, to_pandas_by_line_id, run_sql


def read_genre_flags(data_dir):
    return np.array(
        run_sql(f"{movies_sql.CATALOG} ORDER BY line_id", data_dir)[
            "flags"
        ].to_pylist(),
        float,
    )


def total_cost(vectors):
    return np.sum((vectors - vectors.mean(axis=0)) ** 2)


def distances_to_cluster_means(assignments, vectors, k):
    assert set(assignments.cluster) == set(range(k))
    means = [
        vectors[assignments.cluster == cluster].mean(axis=0) for cluster in range(k)
    ]
    return np.array([((vectors - mean) ** 2).sum(axis=1) for mean in means])


def test_cosine_estimates_are_within_tolerance_and_exact_for_rare_genres(spark, tables):
    pairs = movies.genre_cosine_with_estimate(spark, tables)
    assert_matches_sql(
        pairs.select("i", "j", "cosine"), movies_sql.GENRE_COSINES, tables
    )
    result = pairs.toPandas()
    genre_counts = read_genre_flags(tables).sum(axis=0)
    assert result.abs_error.to_numpy() == pytest.approx(
        (result.cosine - result.estimate.fillna(0)).abs()
    )
    assert result.mean_abs_error.to_numpy() == pytest.approx(result.abs_error.mean())
    assert result.abs_error.max() <= 0.3 and result.abs_error.mean() <= 0.03
    is_rare = np.maximum(genre_counts[result.i], genre_counts[result.j]) <= 294
    assert ((result.abs_error < 1e-12) == is_rare).all()


def test_genre_job_returns_summary_and_writes_reports(spark, tables, tmp_path):
    flags = read_genre_flags(tables)
    [summary] = movies.run_genre_analysis(
        read_feed(spark, tables, MOVIE_FEED), str(tmp_path)
    ).collect()
    assert summary[:4] == (
        len(flags),
        flags[:, 5].sum(),
        flags[:, 18].sum(),
        flags[:, 14] @ flags[:, 8],
    )
    cosines = run_sql(movies_sql.GENRE_COSINES, tables)["cosine"].to_numpy()
    assert (summary.genre_pairs, summary.mean_cosine) == pytest.approx(
        (len(cosines), cosines.mean())
    )
    assert summary.estimate_mae <= 0.03

    angles = np.array(run_sql(movies_sql.GENRE_ANGLES, tables)["angles"].to_pylist())
    output = JobOutput(spark, tmp_path)
    assert summary.total_cost == pytest.approx(total_cost(angles))
    assert summary.bisecting_cost < summary.kmeans_cost < summary.total_cost
    projected = angles @ brute_force.principal_components(angles, 10)[1].T
    for name, vectors in {
        "kmeans": angles,
        "pca_kmeans": projected,
        "bisecting": angles,
    }.items():
        centres = np.array(output.report("clusterings")[name]["centres"])
        min_squared_distances = (
            ((vectors[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        )
        assert summary[f"{name}_cost"] == pytest.approx(min_squared_distances.sum())
    assert output.report("genres") == {
        "rows": len(flags),
        "columns": 19,
        "totals": dict(zip(GENRES, flags.sum(axis=0), strict=True)),
    }
    assert output.table("power_iteration").count() == 2


def test_power_iteration_splits_connected_genres_into_two_clusters(spark, tiny_tables):
    pairs = run_sql(movies_sql.GENRE_COSINES, tiny_tables).to_pydict()
    first, second = movies.power_iteration_clusters(spark, tiny_tables).collect()
    assert sorted(first.members + second.members) == sorted({*pairs["i"], *pairs["j"]})
    for cluster in (first, second):
        assert cluster.members == sorted(cluster.members) and cluster.size == len(
            cluster.members
        )
        assert cluster.genres == [GENRES[member] for member in cluster.members]


@pytest.mark.parametrize("on_components", [False, True])
def test_kmeans_assigns_each_movie_to_nearest_centroid(spark, tables, on_components):
    vectors = read_genre_flags(tables)
    query = movie_clusters.movie_kmeans
    if on_components:
        vectors = vectors @ brute_force.principal_components(vectors, 10)[1].T
        query = movie_clusters.movie_pca_kmeans
    result = to_pandas_by_line_id(query(spark, tables))
    distances = distances_to_cluster_means(result, vectors, 2)
    assert (result.cluster == distances.argmin(axis=0)).all()
    assert result.squared_distance.to_numpy() == pytest.approx(distances.min(axis=0))


def test_bisecting_kmeans_explains_at_least_a_quarter_of_variance(spark, small_tables):
    flags = read_genre_flags(small_tables)
    result = to_pandas_by_line_id(
        movie_clusters.movie_bisecting_kmeans(spark, small_tables)
    )
    assigned_distances = distances_to_cluster_means(result, flags, 6)[
        result.cluster, np.arange(len(flags))
    ]
    assert result.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert assigned_distances.sum() <= 0.75 * total_cost(flags)


def test_genre_flag_pca_matches_reference(spark, tables):
    flags = read_genre_flags(tables)
    variances, loadings = brute_force.principal_components(flags, 10)
    result = (
        movie_clusters.principal_components(spark, tables)
        .toPandas()
        .sort_values("component")
    )
    assert result.variance.to_numpy() == pytest.approx(variances)
    assert result.variance_share.to_numpy() == pytest.approx(
        variances / flags.var(axis=0, ddof=1).sum()
    )
    assert np.stack(result.loadings) == pytest.approx(loadings, abs=1e-9)


def test_embeddings_are_projected_without_centring(spark, tables):
    valid_embeddings = run_sql(
        f"{embeddings_sql.VECTORS} ORDER BY vec_id", tables
    ).to_pydict()
    vectors = np.array(valid_embeddings["v"])
    result = embeddings.pca_projection(spark, tables).toPandas().sort_values("vec_id")
    assert list(result.vec_id) == valid_embeddings["vec_id"]
    expected = vectors @ brute_force.principal_components(vectors, 10)[1].T
    assert np.stack(result.projection) == pytest.approx(expected, abs=1e-9)
