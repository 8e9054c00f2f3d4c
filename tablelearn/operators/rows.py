"""Row-level operators: deduplication and top-N ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.runtime.frames import aggregate_by


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns but ``key``, keeping the smallest key and a ``copies`` count.

    Duplicates are combined map-side before the shuffle, so heavily duplicated records do not
    cause skew.
    """
    value_columns = [column for column in df.columns if column != key]
    deduplicated = aggregate_by(
        df, value_columns, **{key: f"min({key})"}, copies="count(1)"
    )
    return deduplicated.select(key, *value_columns, "copies")


def get_top_rows(
    df: DataFrame, n: int, rank_by: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows, with their 1-based rank in a leading ``place`` column.

    Rows are ordered by the numeric ``rank_by`` columns descending, then by ``tiebreakers``
    ascending. Each task keeps only its own top rows, which avoids a global sort.
    """
    sort_columns: list[Column] = [*map(F.desc, rank_by), *map(F.asc, tiebreakers)]
    top_rows = df.orderBy(*sort_columns).limit(n)
    order_by_sql = ", ".join([*(f"{c} DESC" for c in rank_by), *tiebreakers])
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {order_by_sql}) AS place", "*"
    )
