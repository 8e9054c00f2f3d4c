"""Grouped weighted least squares with standard errors and significance tests.

The rows of each group are reduced to one small triangular factor by a tall-and-skinny QR
decomposition (Demmel et al., 2012). Unlike the normal equations, it squares neither the condition
number nor the values, so collinear columns and exact fits are detected at any scale. Only the
factors are shuffled, so skewed group sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.functions.distributions import student_t_two_sided_p_value
from tablelearn.operators.blocks import FAN_IN, as_matrix, reduce_rows
from tablelearn.operators.moments import get_moments_fan_in
from tablelearn.runtime.frames import create_local_df

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-9
# A residual below these fractions of a column's variation or magnitude counts as rounding error.
_NEGLIGIBLE_VARIATION = 1e-12
_NEGLIGIBLE_SIZE = 1e-15

_TERMS_SCHEMA = "term int, estimate double, std_error double, t_value double, p_value double, dof bigint"
# The R factor of the weighted rows (1, features, label), shifted by one row chosen as the origin.
_FACTORS_SCHEMA = "rows bigint, origin array<double>, factor array<double>"


def infer_coefficients(examples: DataFrame, num_features: int) -> DataFrame:
    """Regress ``label`` on ``features`` like :func:`infer_weighted_coefficients`, unweighted."""
    factorisation = reduce_rows(
        examples,
        "concat(array(1D, 1D), features, array(label))",
        _factorise_block,
        lambda left, right: _merged(*map(np.array, zip(left, right, strict=True))),
        get_moments_fan_in(num_features + 2),
    )
    return create_local_df(
        examples.sparkSession,
        _compute_term_statistics(*factorisation) if factorisation else [],
        _TERMS_SCHEMA,
    )


def infer_weighted_coefficients(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(term, estimate, std_error, t_value, p_value, dof)`` per group, intercept last.

    ``features``, ``label`` and ``weight`` are column names or SQL expressions. Values must be
    finite and weights non-negative. A zero-weight row does not affect the fit, but still counts
    towards the degrees of freedom.

    A group is omitted if its features are linearly dependent or it has no residual degrees of
    freedom. For an exact fit the standard errors are 0, and the t-values and p-values are null.
    """
    values_sql = ", ".join(
        f"double({expr})" for expr in [weight, "1", *features, label]
    )
    keys = [f"key_{index}" for index in range(len(by) + 1)]
    vectors_df = df.selectExpr(
        f"spark_partition_id() % {FAN_IN}", *by, f"array({values_sql})"
    )
    vectors_df = vectors_df.toDF(*keys, "vector")
    factor_schema, term_schema = (
        StructType([*vectors_df.schema[:-1], *StructType.fromDDL(ddl)])
        for ddl in (_FACTORS_SCHEMA, _TERMS_SCHEMA)
    )
    factor_arrow_schema = to_arrow_schema(factor_schema)
    term_arrow_schema = to_arrow_schema(term_schema)

    def build_table(
        group: pa.Table, results: Iterable[tuple], schema: pa.Schema
    ) -> pa.Table:
        key = [group[name][0].as_py() for name in keys]
        records = [
            dict(zip(schema.names, (*key, *result), strict=True)) for result in results
        ]
        return pa.Table.from_pylist(records, schema)

    def factorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = as_matrix(batch["vector"])
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            for index, row_indices in enumerate(groups["row_list"]):
                partial_factor = _factorise_block(block[row_indices.values.to_numpy()])
                yield from build_table(
                    groups[index:], [partial_factor], factor_arrow_schema
                ).to_batches()

    # The first key is a salt that spreads each group across tasks. The final merge is unsalted.
    terms_df = (
        vectors_df.mapInArrow(factorise, factor_schema)
        .groupBy(*keys)
        .applyInArrow(
            lambda partials: build_table(
                partials, [_merge_partial_factors(partials)], factor_arrow_schema
            ),
            factor_schema,
        )
        .selectExpr(f"0 AS {keys[0]}", f"* EXCEPT ({keys[0]})")
        .groupBy(*keys)
        .applyInArrow(
            lambda partials: build_table(
                partials,
                _compute_term_statistics(*_merge_partial_factors(partials)),
                term_arrow_schema,
            ),
            term_schema,
        )
    )
    return terms_df.drop(keys[0]).toDF(*by, *term_schema.names[len(keys) :])


def _factorise_block(block: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, origin and flattened R factor of a block.

    The origin is the row with the largest weight, so a constant column becomes exactly zero.
    """
    weights, rows = block[:, 0], block[:, 1:]
    if not np.isfinite(block).all() or weights.min() < 0:
        raise ValueError("values must be finite and not null, and weights not negative")
    origin = np.append(0.0, rows[weights.argmax(), 1:])
    return (
        len(block),
        origin,
        _compute_triangular_factor((rows - origin) * np.sqrt(weights)[:, None]),
    )


def _merge_partial_factors(partials: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    origins, flat_factors = (
        as_matrix(partials[name].combine_chunks()) for name in ("origin", "factor")
    )
    return _merged(partials["rows"].to_numpy(), origins, flat_factors)


def _merged(
    row_counts: np.ndarray, origins: np.ndarray, flat_factors: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    factors = flat_factors.reshape(*origins.shape, -1)
    origin = origins[np.abs(flat_factors[:, 0]).argmax()]
    shifted = factors + factors[:, :, :1] * (origins - origin)[:, None, :]
    return int(row_counts.sum()), origin, _compute_triangular_factor(np.vstack(shifted))


def _compute_triangular_factor(rows: np.ndarray) -> np.ndarray:
    """Return the square R factor of the QR decomposition of ``rows``, flattened."""
    padding = np.zeros((rows.shape[1], rows.shape[1]))
    return np.linalg.qr(np.vstack([rows, padding]), mode="r").ravel()


def _compute_term_statistics(
    num_rows: int, origin: np.ndarray, flat_factor: np.ndarray
) -> Iterator[tuple]:
    if not np.isfinite(flat_factor).all():
        raise OverflowError("the weighted values exceed the range of doubles")
    factor = flat_factor.reshape(len(origin), -1)
    dof = num_rows - (len(origin) - 1)
    norms = np.hypot.reduce(factor, axis=0)
    if dof <= 0 or not norms[:-1].all():
        return
    design = factor[:-1, :-1] / norms[:-1]
    if np.linalg.svd(design, compute_uv=False)[-1] < _NEGLIGIBLE_VARIATION:
        return
    inverse = np.linalg.inv(design) / norms[:-1, None]
    # Undo the origin shift so that the first term is the intercept at zero.
    inverse[0] -= origin[:-1] @ inverse
    estimates = inverse @ factor[:-1, -1]
    estimates[0] += origin[-1]

    residual = abs(factor[-1, -1])
    label_scale = abs(origin[-1] * factor[0, 0])
    is_exact = (
        residual <= _NEGLIGIBLE_VARIATION * norms[-1] + _NEGLIGIBLE_SIZE * label_scale
    )
    std_errors = residual / np.sqrt(dof) * np.hypot.reduce(np.abs(inverse), axis=1)
    for term, (estimate, std_error) in enumerate(
        np.roll(np.c_[estimates, std_errors], -1, axis=0)
    ):
        if is_exact:
            yield term, estimate + 0.0, 0.0, None, None, dof
        else:
            p_value = student_t_two_sided_p_value(estimate / std_error, dof)
            yield term, estimate, std_error, estimate / std_error, p_value * (
                p_value >= MIN_P_VALUE
            ), dof
