"""Means and co-moments of vectors, used for correlations, PCA and linear regression.

Each block is centred on its own mean and blocks are merged with the pairwise update of Chan, Golub
and LeVeque (1979), so a large common offset causes no loss of precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.functions.numeric import double_array_literal
from tablelearn.operators.blocks import FAN_IN, reduce_rows

# Memory budget for one merge step of a tree reduction.
_MERGE_BYTES = 256 << 20
_MIN_SAFE_SQUARE = 1e-290


class Moments(NamedTuple):
    """Summary statistics of a set of rows. ``scatter`` sums the outer products of the centred rows.

    ``sizes`` holds the maximum absolute value of each column, or 0 for constant columns.
    """

    rows: float
    mean: np.ndarray
    scatter: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, stats: tuple) -> Moments:
        """Finalise merged statistics. Constant columns get their exact mean and zero scatter."""
        count, mean, scatter, col_min, col_max = stats
        is_varying = col_min < col_max
        return cls(
            count,
            np.where(is_varying, mean, col_min),
            np.where(np.outer(is_varying, is_varying), scatter, 0.0),
            np.where(is_varying, np.maximum(-col_min, col_max), 0.0),
        )

    @property
    def is_out_of_range(self) -> np.ndarray:
        """Boolean mask of the columns whose scatter overflowed or lost precision to underflow."""
        sum_sq = np.diag(self.scatter)
        return (self.sizes > 0) & ~(
            (sum_sq > _MIN_SAFE_SQUARE) & (sum_sq < 1 / _MIN_SAFE_SQUARE)
        )

    @property
    def units(self) -> np.ndarray:
        """The divisor that scales each column into range; 1 for columns already in range."""
        return np.where(self.is_out_of_range, self.sizes, 1.0)

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance."""
        return self.scatter / max(self.rows - 1, 1)

    @property
    def spread(self) -> np.ndarray:
        """The sample standard deviation of each column."""
        return np.sqrt(np.diag(self.scatter) / max(self.rows - 1, 1))

    def select(self, mask: np.ndarray) -> Moments:
        """Return the moments of the columns selected by the boolean array ``mask``."""
        if mask.all():
            return self
        scatter = self.scatter[np.ix_(mask, mask)]
        return Moments(self.rows, self.mean[mask], scatter, self.sizes[mask])


def compute_block_moments(
    block: np.ndarray, weights: np.ndarray | None = None
) -> tuple:
    """Return the count, mean, scatter, minimum and maximum of a non-empty block.

    ``weights`` are treated as frequency weights.
    """
    mean = np.average(block, axis=0, weights=weights)
    centred = block - mean
    if weights is not None:
        centred *= np.sqrt(weights)[:, None]
    count = len(block) if weights is None else weights.sum()
    return count, mean, centred.T @ centred, block.min(axis=0), block.max(axis=0)


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the partial moments of two sets of rows."""
    left_count, left_mean, left_scatter, left_min, left_max = left
    right_count, right_mean, right_scatter, right_min, right_max = right
    count = left_count + right_count
    delta = right_mean - left_mean
    mean_shift = delta * (right_count / count)
    scatter = np.outer(delta, mean_shift * left_count)
    scatter += left_scatter
    scatter += right_scatter
    col_min = np.minimum(left_min, right_min)
    col_max = np.maximum(left_max, right_max)
    return count, left_mean + mean_shift, scatter, col_min, col_max


def merge_grouped_moments(left: dict, right: dict) -> dict:
    """Merge two dictionaries of partial moments keyed by group."""
    merged = {
        group: merge_moments(left[group], right[group])
        for group in left.keys() & right.keys()
    }
    return left | right | merged


def get_moments_fan_in(width: int, num_groups: int = 1) -> int:
    """Return how many tasks' partial moments to merge per step, based on the memory budget."""
    return min(max(_MERGE_BYTES // (8 * num_groups * width**2), 2), FAN_IN)


def compute_moments(df: DataFrame, vector: str, width: int) -> Moments | None:
    """Compute the moments of the SQL array ``vector`` in one pass; ``None`` for empty input."""
    stats = reduce_rows(
        df, vector, compute_block_moments, merge_moments, get_moments_fan_in(width)
    )
    return None if stats is None else Moments.of(stats)


def compute_scaled_moments(
    df: DataFrame, vector: str, width: int
) -> tuple[Moments | None, np.ndarray]:
    """Return the moments of the rescaled ``vector`` and the per-column divisors (``units``).

    A second pass is needed only if a column is out of range.
    """
    moments = compute_moments(df, vector, width)
    if moments is None or not moments.is_out_of_range.any():
        return moments, np.ones(width)
    rescaled = f"zip_with({vector}, {double_array_literal(moments.units)}, (value, unit) -> value / unit)"
    return compute_moments(df, rescaled, width), moments.units


def compute_gram_matrix(df: DataFrame, vector: str, width: int) -> np.ndarray | None:
    """Sum the outer product of each vector with itself; return ``None`` for empty input."""
    return reduce_rows(
        df, vector, lambda block: block.T @ block, fan_in=get_moments_fan_in(width)
    )
