"""Descriptive statistics of a column of feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.moments import compute_scaled_moments
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import checkpoint_table


def compute_matrix_shape(
    df: DataFrame, vector: str = "features", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of the matrix whose rows are ``vector``."""
    return aggregate_by(
        df, by, row_count="count(1)", column_count=f"max(array_size({vector}))"
    )


def summarise_features(
    df: DataFrame, vector: str = "features", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample variance, non-zero count and norms per ``feature``.

    Also supports streaming DataFrames.
    """
    return aggregate_by(
        df.selectExpr(*by, f"posexplode({vector}) AS (feature, value)"),
        [*by, "feature"],
        examples="count(value)",
        mean="avg(value)",
        variance="coalesce(var_samp(value), 0D)",
        nonzeros="count_if(value != 0)",
        l1_norm="sum(abs(value))",
        l2_norm="sqrt(sum(value * value))",
    )


def compute_pearson_correlations(df: DataFrame, vector: str, width: int) -> DataFrame:
    """Return the Pearson correlation of every ordered feature pair as ``(i, j, correlation)``.

    The diagonal is 1, and off-diagonal entries for a constant feature are null. The result is
    empty if the input has fewer than two rows.
    """
    moments, _ = compute_scaled_moments(df, vector, width)
    entries = []
    if moments is not None and moments.rows >= 2:
        covariance = moments.covariance
        stddev = moments.spread
        for i, j in np.ndindex(width, width):
            scale = stddev[i] * stddev[j]
            pair_covariance = covariance[min(i, j), max(i, j)]
            correlation = (
                min(max(pair_covariance / scale, -1.0), 1.0) if scale > 0 else None
            )
            entries.append((i, j, 1.0 if i == j else correlation))
    return create_local_df(df.sparkSession, entries, "i int, j int, correlation double")


def rank_features(df: DataFrame, key: str, vector: str, width: int) -> DataFrame:
    """Replace each feature value with its exact rank across all rows, returning ``(key, ranks)``.

    Ties get their average rank. Only distinct values are sorted, so low-cardinality features are
    cheaper to rank.
    """
    vectors = checkpoint_table(df.selectExpr(key, f"{vector} AS vector"))
    exploded = vectors.selectExpr(key, "posexplode(vector) AS (feature, value)")
    value_counts = aggregate_by(exploded, ["feature", "value"], ties="count(1)")
    ranks = with_running_totals(
        value_counts, ["feature"], ["value"], rows="ties"
    ).selectExpr("feature", "value", "running_rows - (ties - 1) / 2 AS rank")
    ranked = LookupTable.of(ranks).attach(exploded, ["feature", "value"])
    ranks_sql = ", ".join(
        f"max(rank) FILTER (WHERE feature = {k})" for k in range(width)
    )
    return aggregate_by(ranked, [key], ranks=f"array({ranks_sql})")


def compute_spearman_correlations(
    df: DataFrame, key: str, vector: str, width: int
) -> DataFrame:
    """Apply :func:`compute_pearson_correlations` to the feature ranks. ``key`` must be unique."""
    return compute_pearson_correlations(
        rank_features(df, key, vector, width), "ranks", width
    )
