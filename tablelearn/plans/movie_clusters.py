"""Cluster movies by their genre flags.

Clusters are fitted on the distinct genre combinations, weighted by movie count. There are at most
2 ** 19 combinations, so the cost per iteration is bounded regardless of catalogue size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.learning import clustering
from tablelearn.learning.pca import fit_components
from tablelearn.operators.lookup import LookupTable
from tablelearn.plans.movies import GENRE_FLAGS, PRINCIPAL_COMPONENTS, read_movies
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import pin_measuring, new_scratch_path
from tablelearn.sources.feeds import GENRES
from tablelearn.storage.runs import job_run


def run_movie_clustering(
    movies: DataFrame,
    output: str,
    method: clustering.ClusteringMethod,
    k: int,
    num_components: int | None = None,
) -> DataFrame:
    """Fit ``k`` clusters on ``(line_id, genres)``; return each movie's cluster and squared distance.

    If ``num_components`` is set, the flags are first projected onto that many principal components.
    Writes ``assignments``, and reports the centroids and total cost in ``clustering.json``.
    """
    spark = movies.sparkSession
    with job_run(spark, output) as run:
        movies, metrics = pin_measuring(movies, rows="count(1)")
        if metrics["rows"] < (2 if num_components else 1):
            empty_df = create_local_df(
                spark, [], "line_id bigint, cluster int, squared_distance double"
            )
            return run.write("assignments", empty_df)
        genre_sets = aggregate_by(movies, ["genres"], movies="count(1)").selectExpr(
            "*", f"{GENRE_FLAGS} AS vector"
        )
        if num_components:
            pca = fit_components(movies, GENRE_FLAGS, len(GENRES), num_components)
            genre_sets = genre_sets.withColumn("vector", pca.project("vector"))
        with clustering.cache_weighted_points(
            genre_sets, "vector", weight="movies"
        ) as points:
            model = method(points, k)
        run.report("clustering", **model.facts())
        cluster_lookup = LookupTable.of(
            model.with_cluster(genre_sets, "vector").drop("movies", "vector")
        )
        return run.write(
            "assignments", cluster_lookup.attach(movies, ["genres"]).drop("genres")
        )


def movie_kmeans(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Return each movie's k-means cluster and its squared distance to the centroid."""
    output = new_scratch_path(spark, "movie-clusters")
    return run_movie_clustering(
        read_movies(spark, folder), output, clustering.kmeans, k
    )


def movie_pca_kmeans(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Like :func:`movie_kmeans`, but on the top ten principal components of the genre flags."""
    output = new_scratch_path(spark, "movie-clusters")
    movies = read_movies(spark, folder)
    return run_movie_clustering(
        movies, output, clustering.kmeans, k, PRINCIPAL_COMPONENTS
    )


def movie_bisecting_kmeans(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Like :func:`movie_kmeans`, but using bisecting k-means."""
    output = new_scratch_path(spark, "movie-clusters")
    return run_movie_clustering(
        read_movies(spark, folder), output, clustering.bisecting_kmeans, k
    )


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten principal components of the genre flags; empty unless the flags vary."""
    pca = fit_components(
        read_movies(spark, folder), GENRE_FLAGS, len(GENRES), PRINCIPAL_COMPONENTS
    )
    rows = []
    if pca and pca.total_variance > 0:
        variance_ratios = pca.variances / pca.total_variance
        rows = zip(
            range(len(variance_ratios)),
            pca.variances,
            variance_ratios,
            pca.loadings,
            strict=True,
        )
    return create_local_df(
        spark,
        rows,
        "component int, variance double, variance_share double, loadings array<double>",
    )
