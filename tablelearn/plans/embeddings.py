"""Clustering, PCA and Gram matrix of ``embeddings``, excluding incomplete or non-finite vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.numeric import all_finite, double_literal
from tablelearn.functions.text import string_literal
from tablelearn.learning import clustering
from tablelearn.learning.pca import PrincipalComponents, fit_components
from tablelearn.operators.matrices import compute_gram_entries
from tablelearn.operators.moments import compute_moments
from tablelearn.runtime.frames import create_local_df, union_by_name, aggregate_by
from tablelearn.runtime.scratch import checkpoint_table, pin_measuring, new_scratch_path
from tablelearn.runtime.threads import run_concurrently
from tablelearn.sources.tables import read_table
from tablelearn.storage.runs import job_run

WIDTH = 64
COMPONENTS = 10

_ASSIGNMENT_SCHEMA = (
    "method string, vec_id bigint, cluster int, squared_distance double"
)


def run_vector_clustering(
    table: DataFrame, output: str, width: int = WIDTH
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows with three methods and return their ``assignments``.

    The methods are k-means (k=2), k-means on the top principal components (k=2), and bisecting
    k-means (k=6). Distances are to the assigned cluster's centroid. Centroids and total costs are
    written to ``clusterings.json``. The result is empty with fewer than two distinct vectors.
    """
    spark = table.sparkSession
    vectors = _filter_valid_embeddings(table, width).select("vec_id", "embedding")

    def fit_and_assign(
        name: str, df: DataFrame, method: clustering.ClusteringMethod, k: int
    ) -> tuple:
        with clustering.cache_weighted_points(df, "embedding") as points:
            model = clustering.recompute_centres(points, method(points, k))
        assignments = model.with_cluster(df, "embedding").drop("embedding")
        return (
            name,
            model.facts(),
            assignments.selectExpr(f"{string_literal(name)} AS method", "*"),
        )

    with job_run(spark, output) as run:
        moments, results = compute_moments(vectors, "embedding", width), []
        if moments is not None and moments.sizes.any():
            projection = PrincipalComponents.of(moments, COMPONENTS).project(
                "embedding"
            )
            projected_df = vectors.withColumn("embedding", projection)
            results = run_concurrently(
                spark,
                partial(fit_and_assign, "kmeans", vectors, clustering.kmeans, 2),
                partial(
                    fit_and_assign, "pca_kmeans", projected_df, clustering.kmeans, 2
                ),
                partial(
                    fit_and_assign, "bisecting", vectors, clustering.bisecting_kmeans, 6
                ),
            )
        run.report("clusterings", **{name: summary for name, summary, _ in results})
        empty_df = create_local_df(spark, [], _ASSIGNMENT_SCHEMA)
        return run.write(
            "assignments", union_by_name([empty_df, *(df for *_, df in results)])
        )


def embedding_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and squared centroid distance for three k-means variants."""
    embeddings = read_table(spark, folder, "embeddings")
    return run_vector_clustering(embeddings, new_scratch_path(spark, "vector-clusters"))


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upper triangle of the Gram matrix ``X^T X``, where each row of X is a vector."""
    return compute_gram_entries(_read_vectors(spark, folder), "embedding", WIDTH)


def pca_projection(
    spark: SparkSession, folder: str, count: int = COMPONENTS
) -> DataFrame:
    """Project each vector onto the top principal components; empty with fewer than two vectors."""
    vectors = _read_vectors(spark, folder)
    components = fit_components(vectors, "embedding", WIDTH, count)
    if components is None:
        return create_local_df(spark, [], "vec_id bigint, projection array<double>")
    return vectors.select("vec_id", components.project("embedding").alias("projection"))


def clustering_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Assign vectors to the nearest label centroid and return the counts and cost per label."""
    vectors = _read_vectors(spark, folder)
    means_sql = ", ".join(f"avg(get(embedding, {index}))" for index in range(WIDTH))
    labelled_df = vectors.where("label IS NOT NULL")
    centroids = checkpoint_table(
        aggregate_by(
            labelled_df, ["label"], members="count(1)", centre=f"array({means_sql})"
        )
    )
    assignments = clustering.with_nearest_centre(
        vectors.select("embedding"),
        "embedding",
        centroids.selectExpr("label AS centre_id", "centre"),
    ).selectExpr("CAST(centre_id AS INT) AS label", "squared_distance")
    costs, metrics = pin_measuring(
        aggregate_by(
            assignments, ["label"], assigned="count(1)", cost="sum(squared_distance)"
        ),
        cost="sum(cost)",
    )
    return centroids.join(costs, "label", "left").selectExpr(
        "label",
        "members",
        "coalesce(assigned, 0) AS assigned",
        "coalesce(cost, 0D) AS cost",
        f"{double_literal(metrics['cost'] or 0.0)} AS total_cost",
    )


def _read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _filter_valid_embeddings(read_table(spark, folder, "embeddings"), WIDTH)


def _filter_valid_embeddings(embeddings: DataFrame, width: int) -> DataFrame:
    return embeddings.where(
        f"array_size(embedding) = {width} AND {all_finite('embedding')}"
    )
