"""Test vector and matrix column clustering against NumPy on the full dataset."""

import numpy as np
import pytest

from tablelearn import cli
from tablelearn.operators.similarity import compute_sparse_cosines
from tablelearn.plans import embeddings, ratings, ratings_sql
from tablelearn.runtime.frames import create_local_df
from tests.support import JobOutput, run_sql

ENTRIES_SCHEMA = "i bigint, j bigint, val double"


def test_kmeans_variants_match_numpy_distances_and_costs(spark, small_tables, tmp_path):
    table = run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", small_tables)
    vectors = np.array(table["embedding"].to_pylist())
    projected = vectors @ np.linalg.eigh(np.cov(vectors.T))[1][:, -10:]
    cli.main(["cluster-vectors", f"{small_tables}/embeddings.parquet", str(tmp_path)])
    output = JobOutput(spark, tmp_path)
    assignments = output.table("assignments").orderBy("vec_id").toPandas()
    for method, points, k, max_cost_ratio in [
        ("kmeans", vectors, 2, 0.992),
        ("pca_kmeans", projected, 2, 0.95),
        ("bisecting", vectors, 6, 0.98),
    ]:
        result = assignments[assignments.method == method]
        centroids = np.array(
            [points[result.cluster == cluster].mean(axis=0) for cluster in range(k)]
        )
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        assigned_distances = distances[np.arange(len(points)), result.cluster]
        assert list(result.squared_distance) == pytest.approx(list(assigned_distances))
        assert output.report("clusterings")[method]["cost"] == pytest.approx(
            assigned_distances.sum()
        )
        assert assigned_distances.mean() <= max_cost_ratio * points.var(axis=0).sum()
        assert k == 6 or np.mean(distances.argmin(axis=1) == result.cluster) >= 0.95


@pytest.mark.parametrize(
    ("values", "clusters"), [([0.1, 0.1, 0.1], 0), ([0.1, 0.7, 0.1], 2)]
)
def test_equal_vectors_share_a_cluster(spark, tmp_path, values, clusters):
    rows = [(vec_id, [value] * 64) for vec_id, value in enumerate([*values, np.nan])]
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    result = embeddings.run_vector_clustering(df, str(tmp_path)).collect()
    assert {row.cluster for row in result} == set(range(clusters))
    assert (
        len({(row.method, values[row.vec_id], row.cluster) for row in result})
        == 3 * clusters
    )


def test_power_iteration_matches_numpy_from_same_initial_values(spark, tables):
    result = (
        ratings.column_clustering_job(spark, tables).orderBy("column_id").toPandas()
    )
    pairs = (
        run_sql(ratings_sql.COLUMN_COSINES, tables).to_pandas().query("cosine > 1e-9")
    )
    assert list(result.column_id) == sorted({*pairs.col_a, *pairs.col_b})
    a, b = (
        np.searchsorted(result.column_id, ids) for ids in (pairs.col_a, pairs.col_b)
    )
    weights = np.zeros((len(result), len(result)))
    weights[a, b] = weights[b, a] = pairs.cosine
    assert list(result.neighbours) == list(np.count_nonzero(weights, axis=1))
    assert list(result.strength) == pytest.approx(list(weights.sum(axis=1)))

    values = result.start_value.to_numpy()
    assert abs(values.mean()) < 0.3 and 0.8 < values.std() < 1.2
    for _ in range(5):
        values = weights @ values / weights.sum(axis=1)
        values /= np.abs(values).sum()
    assert list(result.final_value) == pytest.approx(list(values), rel=0, abs=1e-12)
    centroids = [values[result.cluster == cluster].mean() for cluster in (0, 1)]
    assert (np.abs(values[:, None] - centroids).argmin(axis=1) == result.cluster).all()


@pytest.mark.parametrize("scale", [1, 1e160, 1e307, 1e-170, 1e-310])
def test_cosine_similarity_is_scale_invariant(spark, scale):
    entries_df = create_local_df(
        spark, [(0, 0, scale), (1, 0, 2 * scale), (0, 1, 2), (1, 1, 1)], ENTRIES_SCHEMA
    )
    assert compute_sparse_cosines(entries_df).collect() == [(0, 1, pytest.approx(0.8))]
