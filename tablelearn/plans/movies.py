"""Movie catalogue ingestion and genre similarity analysis.

Movies are deduplicated on the full record, so an exact duplicate counts once and a corrected record
counts as a separate movie.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.numeric import cosine_to_angular
from tablelearn.functions.text import string_literal
from tablelearn.learning import clustering
from tablelearn.learning.pca import PrincipalComponents
from tablelearn.operators.matrices import to_row_vectors
from tablelearn.operators.moments import compute_moments
from tablelearn.operators.rows import deduplicate_with_counts
from tablelearn.operators.similarity import (
    DenseCosineSimilarity,
    compute_estimation_errors,
)
from tablelearn.plans.reports import quarantine_rejected_lines, write_validated_lines
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import checkpoint_table, new_scratch_path
from tablelearn.runtime.threads import run_concurrently
from tablelearn.sources.feeds import GENRES, MOVIE_FEED, read_feed
from tablelearn.storage.runs import Run, job_run

SIMILARITY_THRESHOLD = 0.1
PRINCIPAL_COMPONENTS = 10

# Genres are stored as a bitmask in the integer ``genres``. This unpacks it into an array of flags.
GENRE_FLAGS = f"array({', '.join(f'shiftright(genres, {bit}) & 1' for bit in range(len(GENRES)))})"

_TEXT_FIELDS = [name for name in MOVIE_FEED.fields if name not in GENRES]
_GENRE_NAMES = f"array({', '.join(map(string_literal, GENRES))})"


def deduplicate_movies(lines: DataFrame) -> DataFrame:
    """Return distinct movies with their first ``line_id``, text fields, ``genres`` and ``copies``."""
    return _merged(MOVIE_FEED.records(lines))


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated movies in a data folder as ``(line_id, genres)``."""
    return deduplicate_movies(read_feed(spark, folder, MOVIE_FEED)).select(
        "line_id", "genres"
    )


def run_catalog_ingest(lines: DataFrame, output: str) -> DataFrame:
    """Write and return the typed movie ``catalog``; rejected lines go to a separate partition."""
    with job_run(lines.sparkSession, output) as run:
        catalog = _merged(MOVIE_FEED.checked(lines), "rejection").selectExpr(
            "line_id", *_TEXT_FIELDS, f"{GENRE_FLAGS} AS flags", "copies", "rejection"
        )
        return write_validated_lines(run, "catalog", catalog)


def run_genre_analysis(lines: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Count, compare and cluster the genres of a raw catalogue, and return a one-row summary.

    Writes ``summary``, ``quarantine``, the totals in ``genres.json``, the exact and estimated
    ``similarities``, the ``power_iteration`` clusters, and ``clusterings.json``.
    """
    spark = lines.sparkSession
    with job_run(spark, output) as run:
        validated = _merged(MOVIE_FEED.checked(lines), "rejection")
        movies = quarantine_rejected_lines(
            run, validated.select("line_id", "genres", "rejection")
        )
        num_movies, similarity = run_concurrently(
            spark, movies.count, lambda: _build_genre_similarity(movies)
        )
        exact = similarity.exact()
        estimates = similarity.estimates("line_id", SIMILARITY_THRESHOLD, seed)
        run.write_soon(
            "power_iteration", lambda: _cluster_by_power_iteration(estimates)
        )

        def count_movies(genre: str, other_genre: str | None = None) -> int:
            return int(
                similarity.gram[GENRES.index(genre), GENRES.index(other_genre or genre)]
            )

        def evaluate_estimates() -> tuple:
            pairs = run.write(
                "similarities", compute_estimation_errors(exact, estimates, ["i", "j"])
            )
            return pairs.selectExpr("count(1)", "avg(cosine)", "avg(abs_error)").first()

        totals = {genre: count_movies(genre) for genre in GENRES}
        run.report("genres", rows=num_movies, columns=len(GENRES), totals=totals)
        counts = (
            num_movies,
            totals["Comedy"],
            totals["Western"],
            count_movies("Romance", "Drama"),
        )
        similarity_stats, costs = run_concurrently(
            spark, evaluate_estimates, lambda: _cluster_genres(run, exact)
        )
        summary = create_local_df(
            spark,
            [(*counts, *similarity_stats, *costs)],
            "movies bigint, comedies bigint, westerns bigint, romance_dramas bigint, "
            "genre_pairs bigint, mean_cosine double, estimate_mae double, total_cost double, "
            "kmeans_cost double, pca_kmeans_cost double, bisecting_cost double",
        )
        return run.write("summary", summary)


def movie_catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per movie, with trimmed text, a decoded URL and 19 genre flags."""
    return run_catalog_ingest(
        read_feed(spark, folder, MOVIE_FEED), new_scratch_path(spark, "catalog")
    )


def movie_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with genre counts, mean similarity, sampling error and clustering costs."""
    return run_genre_analysis(
        read_feed(spark, folder, MOVIE_FEED), new_scratch_path(spark, "genres")
    )


def genre_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the movies in each genre, including genres with no movies."""
    count_exprs = ", ".join(
        f"count_if(bit_get(genres, {bit}) = 1)" for bit in range(len(GENRES))
    )
    return (
        aggregate_by(read_movies(spark, folder), [], counts=f"array({count_exprs})")
        .selectExpr("posexplode(counts) AS (genre_no, movies)")
        .selectExpr("genre_no", f"{_GENRE_NAMES}[genre_no] AS genre", "movies")
    )


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Count the movies shared by each pair of genres, including pairs with none."""
    cooccurrence = _build_genre_similarity(read_movies(spark, folder)).gram
    pairs = combinations(range(len(GENRES)), 2)
    rows = [(i, j, GENRES[i], GENRES[j], int(cooccurrence[i, j])) for i, j in pairs]
    return create_local_df(
        spark, rows, "i int, j int, genre_i string, genre_j string, movies bigint"
    )


def genre_cosine_with_estimate(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return the cosine similarity, sampled estimate and error for each co-occurring genre pair."""
    similarity = _build_genre_similarity(checkpoint_table(read_movies(spark, folder)))
    estimates = similarity.estimates("line_id", SIMILARITY_THRESHOLD, seed)
    return compute_estimation_errors(similarity.exact(), estimates, ["i", "j"])


def genre_angular_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clustering input: each genre's angular similarities to higher-indexed genres."""
    return _to_angular_rows(_build_genre_similarity(read_movies(spark, folder)).exact())


def power_iteration_clusters(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return two genre clusters and their members, by power iteration on estimated similarities."""
    similarity = _build_genre_similarity(checkpoint_table(read_movies(spark, folder)))
    return _cluster_by_power_iteration(
        similarity.estimates("line_id", SIMILARITY_THRESHOLD, seed)
    )


def _merged(records: DataFrame, *extra_columns: str) -> DataFrame:
    bitmask_expr = " + ".join(
        f"shiftleft(`{genre}`, {bit})" for bit, genre in enumerate(GENRES)
    )
    packed = records.selectExpr(
        "line_id", *_TEXT_FIELDS, f"{bitmask_expr} AS genres", *extra_columns
    )
    return deduplicate_with_counts(packed, "line_id")


def _build_genre_similarity(movies: DataFrame) -> DenseCosineSimilarity:
    return DenseCosineSimilarity(movies, GENRE_FLAGS, len(GENRES))


def _to_angular_rows(cosines: DataFrame) -> DataFrame:
    angles = cosines.selectExpr("i", "j", f"{cosine_to_angular('cosine')} AS val")
    return to_row_vectors(angles, len(GENRES)).selectExpr("i", "vals AS angles")


def _cluster_by_power_iteration(estimates: DataFrame) -> DataFrame:
    """Return ``(cluster, size, members, genres)``; each array holds at most 19 genres."""
    # There are at most 171 pairs, and a single partition makes initialisation reproducible across
    # Spark clusters.
    assignments = clustering.power_iteration(
        estimates.coalesce(1), "estimate", k=2, iterations=5
    )
    clusters = aggregate_by(
        assignments,
        ["cluster"],
        size="count(1)",
        members="sort_array(collect_list(int(id)))",
    )
    return clusters.selectExpr(
        "*", f"transform(members, member -> {_GENRE_NAMES}[member]) AS genres"
    )


def _cluster_genres(run: Run, cosines: DataFrame) -> tuple[float | None, ...]:
    """Return the single-cluster, k-means, PCA k-means and bisecting k-means costs."""
    vectors = checkpoint_table(_to_angular_rows(cosines))
    moments = compute_moments(vectors, "angles", len(GENRES))
    if moments is None:
        return (None,) * 4
    projection = PrincipalComponents.of(moments, PRINCIPAL_COMPONENTS).project("angles")

    def fit_clusters(
        method: clustering.ClusteringMethod, df: DataFrame, k: int
    ) -> dict[str, object]:
        with clustering.cache_weighted_points(df, "angles") as points:
            model = method(points, k)
            # Recompute the cost using each vector's nearest centroid, since bisecting k-means may
            # assign it to a different one.
            return model.facts() | {
                "cost": clustering.compute_cost(points, model.centres)
            }

    kmeans_stats, pca_stats, bisecting_stats = run_concurrently(
        run.spark,
        lambda: fit_clusters(clustering.kmeans, vectors, 2),
        lambda: fit_clusters(
            clustering.kmeans, vectors.withColumn("angles", projection), 2
        ),
        lambda: fit_clusters(clustering.bisecting_kmeans, vectors, 6),
    )
    run.report(
        "clusterings",
        kmeans=kmeans_stats,
        pca_kmeans=pca_stats,
        bisecting=bisecting_stats,
    )
    return (
        float(moments.scatter.trace()),
        kmeans_stats["cost"],
        pca_stats["cost"],
        bisecting_stats["cost"],
    )
