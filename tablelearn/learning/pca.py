"""Principal component analysis (PCA) in a single pass over the data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tablelearn.operators.blocks import map_vectors
from tablelearn.operators.moments import Moments, compute_moments

# Loading magnitudes within this tolerance are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit eigenvectors of the sample covariance, one per row, ordered by descending variance.

    Signs are normalised so that the largest-magnitude entry is positive, using the first on ties.
    """

    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments, count: int) -> PrincipalComponents:
        """Compute the top ``count`` principal components from ``moments``."""
        covariance = moments.covariance
        if not np.isfinite(covariance).all():
            raise OverflowError("the vectors are too large to be squared; rescale them")
        variances, eigenvectors = np.linalg.eigh(covariance)
        loadings = eigenvectors.T[::-1][:count]
        magnitudes = np.abs(loadings)
        max_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(np.take_along_axis(loadings, max_indices[:, None], axis=1))
        variances = np.maximum(variances[::-1][:count], 0.0)
        return cls(loadings * signs + 0.0, variances, float(np.trace(covariance)))

    def project(self, vector_sql: str) -> Column:
        """Project the array expression ``vector_sql`` onto the components without centring it."""
        basis = self.loadings.T
        return map_vectors(vector_sql, lambda block: block @ basis)


def fit_components(
    df: DataFrame, vector_sql: str, num_features: int, count: int
) -> PrincipalComponents | None:
    """Return the top ``count`` components of ``vector_sql``, or ``None`` for fewer than 2 rows."""
    moments = compute_moments(df, vector_sql, num_features)
    return (
        PrincipalComponents.of(moments, count)
        if moments and moments.rows >= 2
        else None
    )
