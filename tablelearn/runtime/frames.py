"""Helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Convert small results, such as fitted weights, to a local relation readable without tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_by(table: DataFrame, by: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by the ``by`` columns and compute one named SQL aggregate per keyword argument."""
    return table.groupBy(*by).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def spread(df: DataFrame, key: str, splits_per_core: int = 1) -> DataFrame:
    """Repartition a file scan by ``key`` if it has too few partitions to keep all cores busy.

    Use this when rows cost far more to parse than to shuffle. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() < parallelism * splits_per_core
    return df.repartition(parallelism, key) if needs_repartition else df
