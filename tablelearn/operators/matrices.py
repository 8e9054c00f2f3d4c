"""Sparse matrices of any size in coordinate format, ``(i, j, val)``. Missing entries are 0."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.functions.numeric import double_literal, is_finite
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.moments import compute_gram_matrix
from tablelearn.runtime.frames import create_local_df, aggregate_by


def sum_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Sum the finite values at each ``(i, j)`` and drop entries that sum to 0."""
    finite_entries = entries.where(is_finite("val"))
    return aggregate_by(finite_entries, ["i", "j"], val="sum(val)").where("val != 0")


def to_row_vectors(entries: DataFrame, width: int) -> DataFrame:
    """Return the non-empty rows of a narrow matrix as dense vectors: ``(i, vals, nonzeros)``.

    Entries outside columns 0 to ``width - 1`` are dropped. Values are aggregated directly into
    their row, which needs one shuffle and avoids collecting lists.
    """
    valid_entries = entries.where(f"j BETWEEN 0 AND {width - 1} AND {is_finite('val')}")
    sum_exprs = ", ".join(f"sum(if(j = {column}, val, 0D))" for column in range(width))
    rows = aggregate_by(valid_entries, ["i"], vals=f"array({sum_exprs})")
    return rows.selectExpr("*", "size(array_remove(vals, 0D)) AS nonzeros").where(
        "nonzeros > 0"
    )


def multiply_add(
    a: DataFrame,
    b: DataFrame,
    c: DataFrame | None = None,
    alpha: float = 1.0,
    beta: float = 1.0,
) -> DataFrame:
    """Compute ``alpha * a * b + beta * c`` for matrices in coordinate format.

    The result has an entry wherever a term contributes, even if the terms cancel. Skewed columns of
    ``a`` are spread across tasks, and products are partially aggregated before the shuffle.
    """
    right = LookupTable.of(
        sum_duplicate_entries(b).selectExpr("i AS k", "j", "val AS factor")
    )
    left = sum_duplicate_entries(a).selectExpr("i", "j AS k", "val")
    terms = right.attach(
        left, ["k"], "inner", keys_like=a.selectExpr("j AS k")
    ).selectExpr("i", "j", f"{double_literal(alpha)} * val * factor AS val")
    if c is not None:
        terms = terms.unionByName(
            sum_duplicate_entries(c).selectExpr(
                "i", "j", f"{double_literal(beta)} * val AS val"
            )
        )
    return aggregate_by(terms, ["i", "j"], val="sum(val)")


def multiply_transpose_by_vector(a: DataFrame, x: DataFrame) -> DataFrame:
    """Compute ``transpose(a) * x`` as ``(j, val)``, using column 0 of ``x`` as the vector.

    Every non-empty column of ``a`` produces a row, even if it matches no entry of the vector.
    """
    vector = LookupTable.of(
        sum_duplicate_entries(x.where("j = 0")).selectExpr("i", "val AS factor")
    )
    terms = vector.attach(sum_duplicate_entries(a), ["i"], keys_like=a)
    return aggregate_by(terms, ["j"], val="coalesce(sum(val * factor), 0D)")


def compute_gram_entries(
    df: DataFrame, vector: str, width: int, alpha: float = 1.0
) -> DataFrame:
    """Return the upper triangle of the Gram matrix (sum of outer products), scaled by ``alpha``."""
    gram = compute_gram_matrix(df, vector, width)
    indices = [] if gram is None else zip(*np.triu_indices(width), strict=True)
    entries = [(i, j, alpha * gram[i, j]) for i, j in indices]
    return create_local_df(df.sparkSession, entries, "i int, j int, val double")


def compute_weighted_sums(
    df: DataFrame, by: Sequence[str], weight: str, vector: str, width: int
) -> DataFrame:
    """Sum ``weight * vector`` per group, as ``(slot, weighted_sum)`` plus the count ``rows``."""
    terms = df.selectExpr(*by, f"{weight} AS _weight", f"{vector} AS _vector")
    sum_exprs = ", ".join(
        f"sum(_weight * get(_vector, {slot}))" for slot in range(width)
    )
    totals = aggregate_by(terms, by, rows="count(1)", sums=f"array({sum_exprs})")
    return totals.selectExpr(*by, "rows", "posexplode(sums) AS (slot, weighted_sum)")
