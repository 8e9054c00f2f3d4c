"""Incrementally update the flight graph's edges and airport totals from a stream of flights.

Each flight produces up to two facts: an edge and an origin airport code. Duplicates must be dropped
no matter how late they arrive, so there is no watermark and all previously seen facts stay in the
RocksDB state store. Each micro-batch looks up only its own facts, appends the new ones, and upserts
the resulting deltas into the airport table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.plans.flight_graph import EDGE_COLUMNS, IS_VALID_EDGE
from tablelearn.runtime.frames import aggregate_by
from tablelearn.storage.tables import AppendTable, KeyedTable
from tablelearn.streaming.runner import (
    ROCKSDB_STATE_CONF,
    materialize_replayed_batch,
    start,
    configure_state_store,
)

_FACT_SCHEMA = (
    "origin_id bigint, dest_id bigint, dist int, arrival_delay int, origin_code string"
)
_AIRPORT_SCHEMA = "airport_id bigint, code string, in_degree bigint, out_degree bigint, outgoing_distance bigint"
_SUM_COLUMNS = ("in_degree", "out_degree", "outgoing_distance")


def start_flight_graph(
    flights: DataFrame,
    output: str,
    follow: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the edge and airport tables in ``output``.

    ``state_partitions`` defaults to one per core and cannot be changed after the first run.
    """
    edge_cols = ", ".join(EDGE_COLUMNS)
    facts_df = flights.selectExpr(
        f"stack(2, {edge_cols}, NULL, origin_id, NULL, NULL, NULL, origin_code) AS ({edge_cols}, origin_code)"
    ).where(f"{IS_VALID_EDGE} OR origin_id IS NOT NULL AND origin_code IS NOT NULL")
    new_facts_df = facts_df.mapInArrow(
        _deduplicate_batches, _FACT_SCHEMA
    ).dropDuplicates()
    num_partitions = (
        state_partitions or flights.sparkSession.sparkContext.defaultParallelism
    )
    writer = configure_state_store(
        new_facts_df, num_partitions, ROCKSDB_STATE_CONF
    ).writeStream.foreachBatch(
        lambda batch_df, batch_id: _write_batch(batch_df, batch_id, output)
    )
    return start(writer, f"{output}/checkpoint", follow)


def read_edges(spark: SparkSession, output: str) -> DataFrame:
    """Read the edges from the fact table."""
    return (
        _get_fact_table(spark, output).read().where(IS_VALID_EDGE).select(*EDGE_COLUMNS)
    )


def read_airports(spark: SparkSession, output: str) -> DataFrame:
    """Read the airport table, excluding IDs that have a code but no edges yet."""
    return _get_airport_table(spark, output).read().where("in_degree + out_degree > 0")


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` shuffles every row, which would send all of a hub airport's code
    rows to a single task.
    """
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def _write_batch(facts_df: DataFrame, batch_id: int, output: str) -> None:
    """Append a micro-batch of facts and upsert the resulting airport deltas.

    Both writes are idempotent per batch ID, so it is safe to restart after a failure between them.
    """
    spark = facts_df.sparkSession
    fact_table = _get_fact_table(spark, output)
    if fact_table.has_batch(batch_id):
        materialize_replayed_batch(facts_df)
    is_edge = "bigint(dest_id IS NOT NULL)"
    endpoint_exprs = f"origin_id, origin_code, 0L, {is_edge}, bigint(dist), dest_id, NULL, 1L, 0L, 0L"
    deltas_df = fact_table.append(facts_df, batch_id).selectExpr(
        f"stack(2, {endpoint_exprs}) AS (airport_id, code, {', '.join(_SUM_COLUMNS)})"
    )
    _get_airport_table(spark, output).upsert(
        deltas_df.where("airport_id IS NOT NULL"), batch_id
    )


def _aggregate_airports(airports: DataFrame) -> DataFrame:
    sum_exprs = {column: f"coalesce(sum({column}), 0)" for column in _SUM_COLUMNS}
    return aggregate_by(airports, ["airport_id"], code="min(code)", **sum_exprs)


def _get_fact_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/edges", _FACT_SCHEMA)


def _get_airport_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/airports",
        _AIRPORT_SCHEMA,
        ["airport_id"],
        _aggregate_airports,
    )
