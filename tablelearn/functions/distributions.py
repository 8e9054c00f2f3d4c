"""Tail probabilities for significance tests."""

from __future__ import annotations

import math

import numpy as np

_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(96)


def student_t_two_sided_p_value(t_value: float, dof: int) -> float:
    """Return the two-sided Student's t p-value for ``t_value`` with ``dof`` degrees of freedom.

    With ``t = sqrt(dof) tan(angle)`` the density is proportional to ``cos(angle) ** (dof - 1)``,
    which is smooth enough for Gauss-Legendre quadrature whether ``dof`` is 1 or 1e12.
    """

    def integrate_tail(start_angle: float) -> float:
        half_width = (
            min(math.pi / 2, start_angle + 12 / math.sqrt(dof)) - start_angle
        ) / 2
        angles = start_angle + half_width * (_NODES + 1)
        density = np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))
        return half_width * float(density @ _NODE_WEIGHTS)

    return integrate_tail(math.atan(abs(t_value) / math.sqrt(dof))) / integrate_tail(
        0.0
    )
