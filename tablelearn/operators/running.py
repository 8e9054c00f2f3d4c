"""Exact running totals over groups that are too large for one task.

A window partitioned only by group sorts each group in a single task. This module instead splits the
sort order into ranges of roughly equal size, sums each range independently, and accumulates only
the range subtotals across a group. A row's range is determined by its key, so the subtotals are
computed map-side and the rows themselves are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.lookup import get_shuffle_partitions
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import pin_measuring

# Approximate maximum rows per range, provided there are enough shuffle partitions.
ROWS_PER_RANGE = 100_000
# Keys sampled per range to estimate its bounds, as in Spark's own range partitioning.
_SAMPLE_KEYS_PER_RANGE = 300


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], /, **value_exprs: str
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each named SQL expression.

    Within each ``by`` group, the running total covers the rows up to and including the current one,
    sorted ascending by ``order_by``, and the total covers the whole group. Sort keys must be unique
    within a group, so aggregate duplicate keys first; that also removes skew from hot keys.
    """
    checkpointed, metrics = pin_measuring(df, rows="count(1)")
    num_ranges = _choose_num_ranges(checkpointed, metrics["rows"])
    ranged_df = _with_range_id(
        checkpointed, [*by, *order_by], metrics["rows"], num_ranges
    ).selectExpr("*", "0 AS _everything")
    group_keys = list(by) or ["_everything"]

    group_window = f"PARTITION BY {', '.join(group_keys)}"
    preceding_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    subtotals = {f"_sum_{name}": f"sum({expr})" for name, expr in value_exprs.items()}
    # Prepend an offset row to each range with the sum of the preceding ranges, to avoid a join.
    offset_rows = aggregate_by(
        ranged_df, ["_range", *group_keys], **subtotals
    ).selectExpr(
        "_range",
        *group_keys,
        "true AS _opens",
        *(
            f"sum(_sum_{name}) OVER ({preceding_window}) AS _before_{name}"
            for name in value_exprs
        ),
        *(
            f"sum(_sum_{name}) OVER ({group_window}) AS _total_{name}"
            for name in value_exprs
        ),
    )

    running_window = (
        f"PARTITION BY _range, {', '.join(group_keys)} ORDER BY _opens NULLS LAST, {', '.join(order_by)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    total_exprs = []
    for name, expr in value_exprs.items():
        offset_or_value = f"if(_opens, _before_{name}, {expr})"
        total_exprs.append(
            f"sum({offset_or_value}) OVER ({running_window}) AS running_{name}"
        )
        total_exprs.append(
            f"first(_total_{name}) OVER ({running_window}) AS total_{name}"
        )
    # Pre-sorting by order_by alone is fast, and the window's own sort then only merges sorted runs.
    return (
        ranged_df.sortWithinPartitions(*order_by)
        .unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(num_ranges, "_range")
        .selectExpr(*(f"`{column}`" for column in df.columns), "_opens", *total_exprs)
        .where("_opens IS NULL")
        .drop("_opens")
    )


def _choose_num_ranges(checkpointed: DataFrame, num_rows: int) -> int:
    """Choose at least one range per input partition, unless the ranges would be nearly empty.

    The result is capped at the number of shuffle partitions.
    """
    target_ranges = max(
        checkpointed.rdd.getNumPartitions(), num_rows // ROWS_PER_RANGE + 1
    )
    return min(
        target_ranges,
        num_rows // _SAMPLE_KEYS_PER_RANGE + 1,
        get_shuffle_partitions(checkpointed.sparkSession),
    )


def _with_range_id(
    df: DataFrame, keys: Sequence[str], num_rows: int, num_ranges: int
) -> DataFrame:
    """Add a 0-based ``_range`` id that increases with ``keys`` and splits rows roughly evenly."""
    ranged_df = df.select("*", F.struct(*keys).alias("_key"), F.lit(0).alias("_range"))
    if num_ranges > 1:
        bounds = _estimate_range_bounds(ranged_df.select("_key"), num_rows, num_ranges)
        # Binary search over the bounds, determining one bit of the range id per iteration.
        for bit in reversed(range((num_ranges - 1).bit_length())):
            candidate_id = F.col("_range") + (1 << bit)
            updated_id = F.when(
                F.col("_key") >= F.get(bounds, candidate_id), candidate_id
            )
            ranged_df = ranged_df.withColumn(
                "_range", updated_id.otherwise(F.col("_range"))
            )
    return ranged_df.drop("_key")


def _estimate_range_bounds(
    keys_df: DataFrame, num_rows: int, num_ranges: int
) -> Column:
    """Estimate the lower ``_key`` bound of each range from a sample, as a constant array.

    The bounds affect only partition balance, not correctness.
    """
    sampled_keys = keys_df.sample(
        min(num_ranges * _SAMPLE_KEYS_PER_RANGE / num_rows, 1.0), seed=0
    )
    sorted_keys = aggregate_by(sampled_keys, [], keys="sort_array(collect_list(_key))")
    lower_bound = f"get(keys, int(number * size(keys) DIV {num_ranges}))"
    bounds = f"transform(sequence(0L, {num_ranges - 1}), number -> {lower_bound})"
    # Spark has no struct literal, but it constant-folds from_json on a literal string into one.
    (bounds_json,) = sorted_keys.selectExpr(f"to_json({bounds})").first()
    return F.from_json(F.lit(bounds_json), sorted_keys.schema["keys"].dataType)
