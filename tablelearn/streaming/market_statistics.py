"""Maintain running statistics for each market feature from a stream of raw trading-day records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators.statistics import summarise_features
from tablelearn.plans.datasets import MARKET
from tablelearn.storage.tables import KeyedTable
from tablelearn.streaming.runner import start_upsert_stream

_SCHEMA = (
    "feature int, examples bigint, mean double, variance double, nonzeros bigint, "
    "l1_norm double, l2_norm double"
)


def start_market_statistics(
    lines: DataFrame, output: str, follow: bool = False
) -> StreamingQuery:
    """Start a streaming query that updates the statistics in ``output`` from valid input lines."""
    statistics_df = summarise_features(MARKET.examples(lines))
    table = _table(lines.sparkSession, output)
    return start_upsert_stream(
        statistics_df, table, f"{output}/checkpoint", follow, state_partitions=1
    )


def read_market_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Read the statistics table, which has one row per feature."""
    return _table(spark, output).read()


def _table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/statistics", _SCHEMA, ["feature"])
