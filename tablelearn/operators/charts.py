"""Downsample tables of any size to a small number of points for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.functions.numeric import double_literal
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import checkpoint_table, pin_measuring


def downsample_series(
    table: DataFrame, key: str, value: str, num_buckets: int = 1000
) -> DataFrame:
    """Compute the minimum, mean and maximum of column ``value`` over equal-sized row buckets.

    Rows are numbered from 0 in order of ``key``, which must be unique.
    """
    series = checkpoint_table(table.select(key, value))
    bucketed = with_running_totals(series, [], [key], rows="1L").selectExpr(
        value,
        "running_rows - 1 AS position",
        f"CAST((running_rows - 1) * {num_buckets} DIV total_rows AS INT) AS bucket",
    )
    aggregations = {
        f"min_{value}": f"min({value})",
        f"mean_{value}": f"avg({value})",
        f"max_{value}": f"max({value})",
    }
    return aggregate_by(
        bucketed,
        ["bucket"],
        first_position="min(position)",
        points="count(1)",
        **aggregations,
    )


def compute_regression_lines(
    examples: DataFrame, feature_index: int, models: DataFrame, num_buckets: int = 64
) -> DataFrame:
    """Compute the mean label and each linear model's prediction per bucket of one feature.

    The range from 0 to the feature's maximum is split into equal-width buckets; the result is empty
    unless that maximum is positive. ``models`` must have ``weights`` and ``intercept``; its other
    columns are passed through. Predictions hold all other features at 0.
    """
    points = examples.selectExpr(f"features[{feature_index}] AS x", "label")
    by_value = aggregate_by(points, ["x"], points="count(1)", labels="sum(label)")
    by_value, metrics = pin_measuring(by_value, top="max(x)")
    max_x = metrics["top"] or 0.0
    bucket_sql = f"CAST(least(greatest({num_buckets} * x / {double_literal(max_x)}, 0), {num_buckets - 1}) AS INT)"
    bucket_stats = aggregate_by(
        by_value.where(f"{double_literal(max_x)} > 0").selectExpr(
            "*", f"{bucket_sql} AS bucket"
        ),
        ["bucket"],
        points="sum(points)",
        mean_label="sum(labels) / sum(points)",
    )
    # There are at most ``num_buckets`` points, so attach them to every model as a single array.
    chart_points = bucket_stats.selectExpr(
        "collect_list(struct(bucket, points, mean_label))"
    ).scalar()
    x_mid = f"(bucket + 0.5D) * {double_literal(max_x)} / {num_buckets}"
    return (
        models.withColumn("_chart", chart_points)
        .selectExpr("*", "inline(_chart)")
        .selectExpr(
            *models.drop("weights", "intercept").columns,
            "bucket",
            f"{x_mid} AS x_mid",
            "points",
            "mean_label",
            f"coalesce(intercept, 0D) + weights[{feature_index}] * ({x_mid}) AS line_value",
        )
    )
