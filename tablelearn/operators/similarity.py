"""Cosine similarity between the columns of a matrix, exact or estimated from a sample.

The estimate follows DIMSUM (Zadeh and Carlsson, 2013). Columns are normalised to unit length, then
each entry is sampled with probability proportional to its magnitude and divided by that
probability. The estimate is unbiased, sparse columns stay exact, and the cost of a pair of dense
columns no longer grows with the row count. All results omit column pairs that never co-occur.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.functions.draws import uniform
from tablelearn.functions.numeric import double_literal, double_array_literal
from tablelearn.operators.lookup import LookupTable, get_shuffle_partitions
from tablelearn.operators.matrices import sum_duplicate_entries
from tablelearn.operators.moments import compute_gram_matrix
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import checkpoint_table
from tablelearn.runtime.threads import run_concurrently

# Longer rows are split into tiles of about this many entries; each tile pair is its own group.
CELLS_PER_TILE = 256
# Expected sampled products for two dense columns at the threshold, giving about 25% relative error.
PRODUCTS_AT_THRESHOLD = 16


def _sampled_entry_sql(
    entry_sql: str, key: Sequence[str], num_products: float, threshold: float, seed: int
) -> str:
    """Build SQL that samples a normalised entry: 0 if dropped, otherwise entry / probability.

    Two dense columns whose cosine equals ``threshold`` retain ``num_products`` products on average.
    """
    if threshold <= 0:
        raise ValueError(f"the similarity threshold must be positive: {threshold}")
    probability = f"least({double_literal(math.sqrt(num_products / threshold))} * abs({entry_sql}), 1D)"
    return f"if({uniform('thinning', seed, *key)} < {probability}, {entry_sql} / {probability}, 0D)"


def compute_sparse_cosines(
    entries: DataFrame, threshold: float | None = None, seed: int = 0
) -> DataFrame:
    """Return ``(col_a, col_b, cosine)`` for a matrix of any width, given as ``(i, j, val)``.

    If ``threshold`` is set, the cosines are estimates that are reliable for similarities above it.
    """
    summed_entries = checkpoint_table(sum_duplicate_entries(entries))
    tile_count_sql = f"CAST(ceil(count(1) / {CELLS_PER_TILE}) AS INT)"
    norms, long_rows = run_concurrently(
        entries.sparkSession,
        lambda: LookupTable.of(_compute_column_norms(summed_entries)),
        lambda: LookupTable.of(
            aggregate_by(summed_entries, ["i"], tiles=tile_count_sql).where("tiles > 1")
        ),
    )
    normalised = norms.attach(summed_entries, ["j"]).selectExpr(
        "i", "j", "val * scale / norm AS val"
    )
    if threshold is not None:
        sampled_sql = _sampled_entry_sql(
            "val", ["i", "j"], PRODUCTS_AT_THRESHOLD, threshold, seed
        )
        normalised = normalised.selectExpr("i", "j", f"{sampled_sql} AS val").where(
            "val != 0"
        )
    products = _compute_pairwise_products(
        long_rows.attach(normalised, ["i"], keys_like=summed_entries)
    )
    return aggregate_by(products, ["col_a", "col_b"], cosine="sum(product)")


def _compute_column_norms(entries: DataFrame) -> DataFrame:
    """Return each column's L2 ``norm`` after applying a power-of-two ``scale``.

    Scaling prevents overflow and underflow. Squares are summed at all three scales to avoid an
    extra pass to find the largest entry (Blue, 1978).
    """

    def select_by_magnitude(template: str) -> str:
        large_sql, small_sql, unscaled_sql = (
            template.format(double_literal(2.0**power)) for power in (-600, 600, 0)
        )
        max_abs = "max(abs(val))"
        return f"if({max_abs} > 1e100, {large_sql}, if({max_abs} < 1e-100, {small_sql}, {unscaled_sql}))"

    return aggregate_by(
        entries,
        ["j"],
        scale=select_by_magnitude("{}"),
        norm=select_by_magnitude("sqrt(sum(pow(val * {}, 2)))"),
    )


def _compute_pairwise_products(entries: DataFrame) -> DataFrame:
    """Return the terms of the column dot products, generated from groups of at most two tiles."""
    replicated = (
        entries.fillna({"tiles": 1})
        .selectExpr(
            "i",
            "struct(j, val) AS cell",
            "pmod(hash(j), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "i",
            "cell",
            "tile",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
        )
    )
    # Use a fixed partition count because the rows fan out after the shuffle, which adaptive
    # query execution cannot account for.
    tile_pairs = aggregate_by(
        replicated.repartition(
            get_shuffle_partitions(entries.sparkSession), "i", "low", "high"
        ),
        ["i", "low", "high"],
        low_cells="collect_list(cell) FILTER (WHERE tile = low)",
        high_cells="collect_list(cell) FILTER (WHERE tile = high)",
    )
    return (
        tile_pairs.selectExpr(
            "low < high AS apart", "high_cells", "inline(low_cells) AS (a, x)"
        )
        .selectExpr("apart", "a", "x", "inline(high_cells) AS (b, y)")
        .where("apart OR a < b")
        .selectExpr(
            "least(a, b) AS col_a", "greatest(a, b) AS col_b", "x * y AS product"
        )
    )


class DenseCosineSimilarity:
    """Cosine similarity between the dimensions of a narrow vector column, using its Gram matrix.

    The exact values take one pass over the table, and the estimates another.
    """

    def __init__(self, table: DataFrame, vector: str, width: int) -> None:
        self._table = table.selectExpr("*", f"{vector} AS _vector")
        self._width = width
        self.gram = self._gram("_vector")
        squared_norms = np.diag(self.gram)
        if not np.isfinite(squared_norms).all():
            raise OverflowError("the vectors are too large to be squared; rescale them")
        self._squares = np.where(squared_norms > 0, squared_norms, 1.0)

    def exact(self) -> DataFrame:
        """Return the exact similarities as ``(i, j, cosine)`` with ``i < j``."""
        return self._pairs(
            self.gram / np.sqrt(np.outer(self._squares, self._squares)), "cosine"
        )

    def estimates(self, key: str, threshold: float, seed: int = 0) -> DataFrame:
        """Return ``(i, j, estimate)`` for the sampled pairs. ``key`` uniquely identifies a row."""
        entry_sql = f"x / {double_array_literal(np.sqrt(self._squares))}[k]"
        sampled_sql = _sampled_entry_sql(
            entry_sql, [key, "k"], 10 * math.log(max(self._width, 2)), threshold, seed
        )
        sampled_vector = f"transform(_vector, (x, k) -> if(x = 0, 0D, {sampled_sql}))"
        return self._pairs(self._gram(sampled_vector), "estimate")

    def _gram(self, vector: str) -> np.ndarray:
        gram = compute_gram_matrix(self._table, vector, self._width)
        return np.zeros((self._width, self._width)) if gram is None else gram

    def _pairs(self, matrix: np.ndarray, name: str) -> DataFrame:
        pairs = [(i, j, matrix[i, j]) for i, j in np.argwhere(np.triu(matrix, 1))]
        return create_local_df(
            self._table.sparkSession, pairs, f"i int, j int, {name} double"
        )


def compute_estimation_errors(
    exact: DataFrame, estimates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each ``cosine`` to its ``estimate``, adding ``abs_error`` and ``mean_abs_error``.

    A pair missing from the sample has a null estimate, which is treated as 0 in the errors.
    """
    errors = exact.join(estimates, list(join_keys), "left").selectExpr(
        "*", "abs(cosine - coalesce(estimate, 0D)) AS abs_error"
    )
    return errors.withColumn(
        "mean_abs_error", errors.selectExpr("avg(abs_error)").scalar()
    )
