"""Deterministic splits and samples. A row's assignment depends only on the seed and its key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.draws import uniform
from tablelearn.functions.numeric import double_literal
from tablelearn.functions.text import string_literal

TRAIN_TEST_RATIOS = {"train": 0.8, "test": 0.2}
TRAIN_VALIDATION_TEST_RATIOS = {"train": 0.8, "validation": 0.1, "test": 0.1}


def with_split(
    df: DataFrame, key: str, ratios: Mapping[str, float], seed: int = 0
) -> DataFrame:
    """Add a ``split`` column, assigning rows to the named splits in proportion to ``ratios``."""
    if min(ratios.values(), default=0) < 0 or sum(ratios.values()) <= 0:
        raise ValueError(f"shares must not be negative or all zero: {dict(ratios)}")
    bounds = list(accumulate(ratios.values()))
    random_sql = uniform("split", seed, key)
    cases = " ".join(
        f"WHEN {random_sql} < {double_literal(bound / bounds[-1])} THEN {string_literal(name)}"
        for name, bound in zip(ratios, bounds, strict=True)
    )
    return df.withColumn("split", F.expr(f"CASE {cases} END"))


def with_fold(df: DataFrame, key: str, num_folds: int, seed: int = 0) -> DataFrame:
    """Add a ``fold`` column in ``[0, num_folds)``, independent of a split with the same seed."""
    return df.withColumn(
        "fold", F.expr(f"CAST({uniform('fold', seed, key)} * {num_folds} AS INT)")
    )


def sample_fractions(
    df: DataFrame, keys: Sequence[str], fractions: Sequence[float], seed: int = 0
) -> DataFrame:
    """Draw one independent sample per fraction in a single scan, prepending a ``fraction`` column.

    ``keys`` must uniquely identify a row, since rows with equal keys are kept or dropped together.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"fractions must lie between 0 and 1: {fractions}")
    predicates = [
        f"{uniform(f'sample {f}', seed, *keys)} < {double_literal(f)}"
        for f in fractions
    ]
    fractions_sql = ", ".join(
        f"if({predicate}, {double_literal(f)}, NULL)"
        for predicate, f in zip(predicates, fractions, strict=True)
    )
    return df.where(" OR ".join(predicates)).selectExpr(
        f"explode(array_compact(array({fractions_sql}))) AS fraction", "*"
    )


def sample_rows(df: DataFrame, num_rows: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``num_rows`` from a DataFrame of distinct rows, or all if there are fewer."""
    columns = [f"`{column}`" for column in df.columns]
    return df.orderBy(F.expr(uniform("rows", seed, *columns)), *columns).limit(num_rows)
