"""SQL expressions for linear model arithmetic and loss functions."""

from __future__ import annotations

import math
from collections.abc import Iterable

# Margins are clipped to this magnitude before conversion to probabilities.
MARGIN_LIMIT = 20.0
# Epsilon added to probabilities before taking logarithms, to keep the loss finite.
LOG_LOSS_SHIFT = 1e-11


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite. Evaluates to null for null input."""
    return f"(abs({value}) < {double_literal(math.inf)})"


def all_finite(values: str) -> str:
    """Check that a non-empty array contains only finite, non-null values."""
    # array_contains returns null instead of false if there is no match and the array has a null.
    no_missing = f"NOT array_contains({values}, {double_literal(math.nan)})"
    finite_bounds = (
        f"{is_finite(f'array_min({values})')} AND {is_finite(f'array_max({values})')}"
    )
    return f"coalesce({no_missing} AND {finite_bounds}, false)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 on division by zero or null input."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def double_array_literal(values: Iterable[float]) -> str:
    """Format ``values`` as a SQL array of double literals."""
    return f"array({', '.join(map(double_literal, values))})"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two arrays of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"


def sigmoid(margin: str) -> str:
    """Compute the probability of class 1 under a logistic model."""
    return f"(1D / (1D + exp(-({margin}))))"


def clamped_sigmoid(margin: str) -> str:
    """Apply :func:`sigmoid` to the clipped margin, so the result is never exactly 0 or 1."""
    return sigmoid(
        f"least(greatest({margin}, {double_literal(-MARGIN_LIMIT)}), {double_literal(MARGIN_LIMIT)})"
    )


def log_loss(probability: str, label: str) -> str:
    """Compute the negative log-likelihood of a 0/1 label, given the probability of class 1."""
    shifted = f"least({probability} + {double_literal(LOG_LOSS_SHIFT)}, {double_literal(1 - LOG_LOSS_SHIFT)})"
    return f"(-ln(if({label} = 1, {shifted}, 1D - {shifted})))"


def cosine_to_angular(cosine: str, as_distance: bool = False) -> str:
    """Map a cosine similarity in [0, 1] to a normalised angle in [0, 1].

    By default this is ``2 acos(1 - cosine) / pi``, which is 1 for identical columns. With
    ``as_distance`` it is the angular distance ``2 acos(cosine) / pi``, which is 0 in that case.
    """
    acos_arg = cosine if as_distance else f"1D - {cosine}"
    return f"(2D * acos(least(greatest({acos_arg}, -1D), 1D)) / pi())"
