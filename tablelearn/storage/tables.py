"""Incrementally updated Parquet tables that apply each batch id exactly once.

An incremental batch writes only its own rows and reads no existing data, so its cost scales with
the batch size rather than the table size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import observe_metrics
from tablelearn.storage.files import read_text, write_text
from tablelearn.storage.versions import VersionedFolder

# Minimum number of delta batches before they are compacted into a snapshot.
MIN_BATCHES_PER_SNAPSHOT = 8


class _BatchTable:
    """A versioned folder with one version per batch. Each row is tagged with its batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _batch bigint"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        return batch_id in self.folder.versions()

    def _stored(self, since: int = 0) -> DataFrame:
        paths = [
            path
            for batch_id, path in self.folder.versions().items()
            if batch_id >= since
        ]
        if not paths:
            return create_local_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        tagged_df = df.selectExpr(*self.columns, f"{batch_id}L AS _batch")
        return tagged_df.to(StructType.fromDDL(self._stored_schema))


class AppendTable(_BatchTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._stored().drop("_batch")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless the batch was already applied, and return its stored rows."""
        if not self.has_batch(batch_id):
            with self.folder.publish(batch_id) as path:
                self._stamped(df, batch_id).write.parquet(path)
        return self._stored(since=batch_id).where(f"_batch = {batch_id}").drop("_batch")


class _SnapshotState(NamedTuple):
    """A keyed table's latest snapshot, and the number of batches and rows written since."""

    snapshot: int = 0
    snapshot_rows: int = 0
    later_batches: int = 0
    later_rows: int = 0


class KeyedTable(_BatchTable):
    """A merge-on-read table with one current row per non-null key.

    Without ``combine``, an upsert replaces the row with the same key. Otherwise ``combine`` reduces
    rows to one per key, and its result must not depend on how they were previously merged.

    Once enough delta batches accumulate and their row count reaches that of the last snapshot, the
    next batch compacts them into a new snapshot. This keeps reads fast and limits write
    amplification to 3x.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, root, schema)
        self.key, self._combine = list(key), combine

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._stored(self._extent().snapshot)).select(*self.columns)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the rows of ``changes_df``, unless the batch was already applied."""
        batch_id = self.folder.next_number() if batch_id is None else batch_id
        if self.has_batch(batch_id):
            return
        snapshot_id, snapshot_rows, delta_batches, delta_rows = self._extent()
        should_compact = (
            delta_batches >= MIN_BATCHES_PER_SNAPSHOT and delta_rows >= snapshot_rows
        )
        batch_df = self._stamped(
            self._combine(changes_df) if self._combine else changes_df, batch_id
        )
        if should_compact:
            batch_df = self._stamped(
                self._merged(batch_df.unionByName(self._stored(snapshot_id))), batch_id
            )
        with self.folder.publish(batch_id) as path:
            batch_df, observation = observe_metrics(batch_df, {"written": "count(1)"})
            batch_df.write.parquet(path)
            rows_written = observation.get["written"]
            delta_state = _SnapshotState(
                snapshot_id, snapshot_rows, delta_batches + 1, delta_rows + rows_written
            )
            new_state = (
                _SnapshotState(batch_id, rows_written)
                if should_compact
                else delta_state
            )
            write_text(
                self.spark, f"{path}/_extent.json", json.dumps(new_state._asdict())
            )

    def _extent(self) -> _SnapshotState:
        if not self.folder.versions():
            return _SnapshotState()
        return _SnapshotState(
            **json.loads(read_text(self.spark, f"{self.folder.latest()}/_extent.json"))
        )

    def _merged(self, history_df: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(history_df.drop("_batch"))
        latest_row_expr = f"max_by(struct({', '.join(self.columns)}), _batch)"
        return aggregate_by(history_df, self.key, newest=latest_row_expr).select(
            "newest.*"
        )
