"""Helpers for reading streams, running streaming queries and writing their results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablelearn.runtime.session import bind_to_session, create_isolated_session
from tablelearn.sources.tables import SCHEMAS
from tablelearn.storage.tables import KeyedTable

# For unbounded state: keep it on disk and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, follow: bool
) -> StreamingQuery:
    """Start a query that stops after processing the available data, unless ``follow`` is set."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer if follow else writer.trigger(availableNow=True)).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def configure_state_store(
    stream_df: DataFrame, num_partitions: int, conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Bind the stream to an isolated session with ``num_partitions`` state store partitions.

    Every state partition writes files in every micro-batch, so scale the partition count with the
    state size. The count cannot be changed after the query's first run.
    """
    overrides = {"spark.sql.shuffle.partitions": str(num_partitions), **(conf or {})}
    return bind_to_session(
        create_isolated_session(stream_df.sparkSession, overrides), stream_df
    )


def materialize_replayed_batch(batch_df: DataFrame) -> None:
    """Force evaluation of an already written batch, since Spark only commits state if it runs."""
    batch_df.write.format("noop").mode("append").save()


def start_upsert_stream(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    follow: bool,
    state_partitions: int,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the updated groups."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            materialize_replayed_batch(batch_df)
        table.upsert(batch_df, batch_id)

    writer = configure_state_store(
        aggregate_df, state_partitions
    ).writeStream.outputMode("update")
    return start(writer.foreachBatch(upsert_batch), checkpoint_dir, follow)
