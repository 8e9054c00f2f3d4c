"""Apply Python functions to a DataFrame in small Arrow batches, passing other columns through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


class PositionalTable:
    """A DataFrame with columns renamed by position to avoid collisions with temporary columns."""

    def __init__(self, table: DataFrame) -> None:
        self.names = table.columns
        self.table = table.toDF(
            *(f"column_{index}" for index in range(len(self.names)))
        )

    def __getitem__(self, name: str) -> Column:
        return F.col(self.name_of(name))

    def name_of(self, name: str) -> str:
        """Return the positional alias of the original column ``name``."""
        return f"column_{self.place(name)}"

    def place(self, name: str) -> int:
        """Return the index of the original column ``name``."""
        if name not in self.names:
            raise ValueError(f"no column {name!r} among {self.names}")
        return self.names.index(name)

    def carried(self, added_cols: Sequence[str]) -> list[int]:
        """Return the indices of the passthrough columns: those not replaced by ``added_cols``."""
        replaced = {name.lower() for name in added_cols}
        return [
            index
            for index, name in enumerate(self.names)
            if name.lower() not in replaced
        ]

    def restore(
        self, result_df: DataFrame, added_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Select the passthrough columns under their original names, followed by ``added_cols``."""
        passthrough_cols = (
            F.col(f"column_{index}").alias(self.names[index])
            for index in self.carried(added_cols)
        )
        return result_df.select(*passthrough_cols, *added_cols)


class ColumnAppender:
    """Appends the columns declared by ``output_ddl`` to a chunk's passthrough columns."""

    def __init__(self, columns: PositionalTable, output_ddl: str) -> None:
        added_schema = StructType.fromDDL(output_ddl)
        self.added = added_schema.names
        self._types = to_arrow_schema(added_schema).types
        self._carried = columns.carried(self.added)
        self.schema = StructType(
            [*(columns.table.schema[index] for index in self._carried), *added_schema]
        )

    def __call__(self, chunk: pa.RecordBatch, values: Iterable[Any]) -> pa.RecordBatch:
        new_arrays = (
            pa.array(column, dtype)
            for column, dtype in zip(values, self._types, strict=True)
        )
        return pa.record_batch(
            [*map(chunk.column, self._carried), *new_arrays], self.schema.names
        )


def select_aliased(table: DataFrame, /, **aliases: str) -> DataFrame:
    """Select and rename the columns given as ``alias="column_name"`` keyword arguments."""
    columns = PositionalTable(table)
    return columns.table.select(
        *(columns[name].alias(alias) for alias, name in aliases.items())
    )


def with_computed_columns(
    table: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    compute: Callable[..., Iterable[Any]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared by ``output_ddl``, without a shuffle.

    ``compute`` takes one Arrow array per input column and returns one sequence per new column.
    """
    columns = PositionalTable(table)
    input_indices = [columns.place(name) for name in input_cols]
    appender = ColumnAppender(columns, output_ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            yield appender(chunk, compute(*map(chunk.column, input_indices)))

    return columns.restore(
        columns.table.mapInArrow(process_batches, appender.schema), appender.added
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]
