"""Products and similarities of the sparse matrices in ``matrix_entries``.

Matrix ``a`` holds ratings, ``b`` has 16 factors per column of ``a``, ``c`` has 16 factors per row
of ``a``, and ``x`` is a vector indexed by the rows of ``a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal
from tablelearn.learning import clustering
from tablelearn.operators import matrices
from tablelearn.operators.similarity import compute_sparse_cosines
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.sources.tables import read_table
from tablelearn.storage.runs import job_run

NUM_FACTORS = 16
# Two columns share an edge if their cosine exceeds this threshold, which excludes values that are
# positive only through rounding error.
MIN_EDGE_COSINE = 1e-9


def run_column_clustering(
    entries: DataFrame, output: str, seed: int = 0, k: int = 2, steps: int = 5
) -> DataFrame:
    """Cluster the columns of a matrix ``(i, j, val)`` by power iteration on cosine similarity.

    Returns ``assignments`` for all columns with at least one edge: their neighbours and strength,
    their values before and after ``steps`` iterations, and the k-means ``cluster`` of the final
    value. Cluster sizes and centroids are written to ``clusters.json``.
    """
    with job_run(entries.sparkSession, output) as run:
        edges = compute_sparse_cosines(entries).where(f"cosine > {MIN_EDGE_COSINE}")
        embedding = clustering.compute_power_iteration_embedding(
            edges.toDF("i", "j", "weight"), steps, seed
        )
        with clustering.cache_weighted_points(
            embedding, "array(final_value)"
        ) as points:
            model = (
                clustering.kmeans(points, k, max_iterations=100)
                if points.rows
                else None
            )
        run.report("clusters", **model.facts() if model else {"sizes": []})
        if model:
            assignments = model.with_cluster(embedding, "array(final_value)").drop(
                "squared_distance"
            )
        else:
            assignments = embedding.selectExpr("*", "int(NULL) AS cluster")
        return run.write(
            "assignments", assignments.withColumnRenamed("id", "column_id")
        )


def column_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the non-isolated columns of ``a`` to two clusters using five power iteration steps."""
    output = new_scratch_path(spark, "column-clusters")
    return run_column_clustering(_entries(spark, folder, "a"), output)


def entries_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty rows of ``b`` as dense vectors."""
    return matrices.to_row_vectors(_entries(spark, folder, "b"), NUM_FACTORS)


def matrix_multiply(
    spark: SparkSession, folder: str, alpha: float = 2.0, beta: float = 0.5
) -> DataFrame:
    """Return the entries of ``alpha * a * b + beta * c``."""
    a, b, c = (_entries(spark, folder, name) for name in "abc")
    return matrices.multiply_add(a, b, c, alpha, beta)


def transposed_matrix_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply the transpose of ``a`` by the vector ``x``."""
    return matrices.multiply_transpose_by_vector(
        _entries(spark, folder, "a"), _entries(spark, folder, "x")
    )


def column_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact cosine similarity of each pair of columns in ``a`` that share a row."""
    return compute_sparse_cosines(_entries(spark, folder, "a"))


def column_cosine_sampled(
    spark: SparkSession, folder: str, threshold: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return unbiased cosine similarity estimates for ``a``, downsampling high-norm columns."""
    estimates = compute_sparse_cosines(_entries(spark, folder, "a"), threshold, seed)
    return estimates.withColumnRenamed("cosine", "estimate")


def _entries(spark: SparkSession, folder: str, matrix_name: str) -> DataFrame:
    return (
        read_table(spark, folder, "matrix_entries")
        .where(f"matrix = {string_literal(matrix_name)}")
        .drop("matrix")
    )
