"""SQL expressions for deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, the values do not depend on partitioning or row order, and are stable across task
retries.
"""

from __future__ import annotations

from tablelearn.functions.numeric import double_literal
from tablelearn.functions.text import string_literal


def uniform(salt: str, seed: int, *key_exprs: str) -> str:
    """Sample uniformly from [0, 1). Different salts give independent values for the same seed."""
    hash_expr = (
        f"xxhash64({string_literal(salt)}, {int(seed)}L, {', '.join(key_exprs)})"
    )
    return f"(shiftrightunsigned({hash_expr}, 11) / {double_literal(2**53)})"


def normal(salt: str, seed: int, *key_exprs: str) -> str:
    """Sample a standard normal value using the Box-Muller transform (Box and Muller, 1958)."""
    u_radius, u_angle = (
        uniform(f"{salt} {suffix}", seed, *key_exprs) for suffix in ("radius", "angle")
    )
    return f"(sqrt(-2 * ln(1 - {u_radius})) * cos(2 * pi() * {u_angle}))"
