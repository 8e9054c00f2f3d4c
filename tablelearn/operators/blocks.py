"""Aggregate a table of numeric vectors with NumPy, one block of rows at a time.

The caller supplies ``summarise``, which reduces a matrix of rows to a summary whose size does not
depend on the row count, and ``merge``, which combines two summaries. Block summaries are merged
within each partition, then across partitions by tree aggregation. Summaries should be plain arrays,
tuples and dictionaries.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.runtime.scratch import checkpoint_table, get_shared_dir

SummaryFn = Callable[[np.ndarray], Any]
MergeFn = Callable[[Any, Any], Any]

# Default number of summaries merged per tree node. Callers can lower it for large summaries.
FAN_IN = 1024
# Sized so that a block fits in the CPU cache while it is processed.
CELLS_PER_BLOCK = 1 << 17
# Tasks should be large enough to amortise their startup cost, but still cheap to retry.
MIN_CELLS_PER_TASK = 1 << 20
MAX_CELLS_PER_TASK = 1 << 27


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """View a non-empty Arrow column of equal-length arrays as a matrix."""
    widths = pc.min_max(pc.list_value_length(vectors))
    if vectors.null_count or widths["min"] != widths["max"]:
        raise ValueError("vectors must be non-null and equally long")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def map_vectors(vector: str, transform: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix ``transform`` to batches of the SQL array ``vector``; return an array column."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        result = transform(as_matrix(vectors))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(transform_batch, "array<double>")(_as_double_array(vector))


def reduce_rows(
    table: DataFrame,
    vector: str,
    summarise: SummaryFn,
    merge: MergeFn = operator.add,
    fan_in: int = FAN_IN,
) -> Any:
    """Aggregate the SQL array ``vector`` over ``table`` in one pass; return ``None`` if empty."""

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _merge_all(merge, map(summarise, _iter_matrices(batches)))
        if summary is not None:
            yield _pickle_to_batch(summary)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            pickle.loads(value.as_buffer())
            for batch in batches
            for value in batch["pickled"]
        )
        summary = _merge_all(merge, partials)
        if summary is not None:
            yield _pickle_to_batch(summary)

    summaries = table.select(_as_double_array(vector)).mapInArrow(
        summarise_partition, "pickled binary"
    )
    num_partitions = summaries.rdd.getNumPartitions()
    if num_partitions > fan_in:
        # Getting the partition count ran the upstream shuffles; checkpoint to avoid rerunning them.
        summaries = checkpoint_table(summaries)
    # Each tree level follows a shuffle, so no task needs a second Python worker.
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        summaries = (
            summaries.withColumn("task", F.spark_partition_id())
            .repartitionById(num_partitions, "task")
            .sortWithinPartitions("task")
            .mapInArrow(merge_partition, "pickled binary")
        )
    return _merge_all(merge, map(_unpickle_row, summaries.rdd.collect()))


class RowBlocks:
    """Vectors cached as packed matrices for iterative algorithms.

    This is the only place where the library holds an RDD. Each pass is pure NumPy, so Catalyst has
    nothing to optimise, and replanning doubles the cost of every iteration. The blocks are also
    checkpointed, so they are reloaded rather than recomputed after an executor is lost, and tasks
    do not carry their lineage. Use as a context manager to release the cache.
    """

    def __init__(self, table: DataFrame, vector: str) -> None:
        packed = table.select(_as_double_array(vector)).mapInArrow(
            _pack_blocks, "pickled binary"
        )
        self._cached = packed.rdd.map(_unpickle_row).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        get_shared_dir(table.sparkSession)
        self._cached.checkpoint()
        self._tasks = self._cached
        self.rows, self.width = self.reduce(np.shape, _stacked_shape) or (0, 0)

        num_cells = self.rows * self.width
        num_cores = table.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_cores, math.ceil(num_cells / MIN_CELLS_PER_TASK)),
            num_cells // MAX_CELLS_PER_TASK,
        )
        if 0 < num_partitions < self._cached.getNumPartitions():
            self._tasks = self._cached.coalesce(num_partitions)

    def reduce(
        self, summarise: SummaryFn, merge: MergeFn = operator.add, fan_in: int = FAN_IN
    ) -> Any:
        """Aggregate all rows in one pass; return ``None`` if there are none."""

        def summarise_partition(blocks: Iterable[tuple]) -> list[Any]:
            return [
                _merge_all(
                    merge, (summarise(_unpack_block(*block)) for block in blocks)
                )
            ]

        return _tree_merge(
            self._tasks.mapPartitions(summarise_partition), merge, fan_in
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.unpersist()


def _as_double_array(vector: str) -> Column:
    return F.expr(f"CAST({vector} AS ARRAY<DOUBLE>) AS vector")


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (as_matrix(batch.column(0)) for batch in batches if batch.num_rows)


def _pickle_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"pickled": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


def _unpickle_row(row: tuple) -> Any:
    return pickle.loads(row[0])


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the rows into blocks, bit-packing columns that contain only zeros and ones."""
    for matrix in _iter_matrices(batches):
        num_blocks = min(math.ceil(matrix.size / CELLS_PER_BLOCK), len(matrix))
        for block in np.array_split(matrix, num_blocks):
            is_binary = ((block == 0) | (block == 1)).all(axis=0)
            packed_bits = np.packbits(block.T[is_binary] == 1, axis=1)
            yield _pickle_to_batch(
                (is_binary, packed_bits, np.ascontiguousarray(block.T[~is_binary]))
            )


def _unpack_block(
    is_binary: np.ndarray, packed_bits: np.ndarray, float_columns: np.ndarray
) -> np.ndarray:
    num_rows = float_columns.shape[1]
    columns = np.empty((len(is_binary), num_rows))
    columns[is_binary] = np.unpackbits(packed_bits, axis=1, count=num_rows)
    columns[~is_binary] = float_columns
    return columns.T


def _stacked_shape(top: tuple[int, int], bottom: tuple[int, int]) -> tuple[int, int]:
    if top[1] != bottom[1]:
        raise ValueError("vectors must be non-null and equally long")
    return top[0] + bottom[0], top[1]


def _merge_non_null(merge: MergeFn, left: Any, right: Any) -> Any:
    if left is None or right is None:
        return right if left is None else left
    return merge(left, right)


def _merge_all(merge: MergeFn, summaries: Iterable[Any]) -> Any:
    return reduce(partial(_merge_non_null, merge), summaries, None)


def _tree_merge(summaries: RDD, merge: MergeFn, fan_in: int) -> Any:
    num_partitions = summaries.getNumPartitions()
    if num_partitions <= fan_in:
        return _merge_all(merge, summaries.collect())
    null_safe_merge = partial(_merge_non_null, merge)
    return summaries.treeAggregate(
        None,
        null_safe_merge,
        null_safe_merge,
        depth=math.ceil(math.log(num_partitions, fan_in)),
    )
