"""Joins between a large table and a lookup table whose size is not known in advance."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablelearn.runtime.scratch import pin_measuring

# A key is hot if it accounts for this fraction of the rows, so there are at most 1000 hot keys.
HOT_KEY_FRACTION = 0.001
# Maximum lookup bytes per task for a shuffle hash join. Above this, use a sort-merge join.
HASHED_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with measured upper bounds on its ``rows`` and ``size`` in bytes.

    Measuring up front avoids shuffling the large side of a join. Adaptive query execution would
    already have started that shuffle by the time it detects that the other side is small.
    """

    table: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Checkpoint ``table`` and collect its row count and size in one pass."""
        row_bytes = " + ".join(map(_field_size_sql, table.schema))
        checkpointed, metrics = pin_measuring(
            table, rows="count(1)", size=f"coalesce(sum({row_bytes}), 0)"
        )
        return cls(checkpointed, metrics["rows"], metrics["size"])

    @property
    def fits(self) -> bool:
        """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size <= _get_broadcast_threshold(self.table.sparkSession)

    def select(self, *columns: str) -> LookupTable:
        """Select a subset of the columns, optionally with aliases."""
        return replace(self, table=self.table.selectExpr(*columns))

    def where(self, condition: str) -> LookupTable:
        """Filter rows, recomputing statistics only if the full table is too large to broadcast."""
        filtered = self.table.where(condition)
        return replace(self, table=filtered) if self.fits else LookupTable.of(filtered)

    def join(self, other: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``other`` to this table, assuming the join keys of ``other`` are not skewed."""
        return other.join(self._hinted(self.table), list(on), how)

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "left",
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Left, inner or semi join ``facts`` to this table, handling skewed join keys.

        If the table is too large to broadcast, this uses a shuffle join and salts the hot keys.
        Finding them takes one extra pass over ``facts``, or over ``keys_like`` if a table with a
        similar key distribution is cheaper to scan.
        """
        if self.fits:
            return self.join(facts, on, how)
        key_types = dict(facts.dtypes)
        key_hash = (
            f"xxhash64({', '.join(f'CAST(`{c}` AS {key_types[c]})' for c in on)})"
        )
        hashes = (facts if keys_like is None else keys_like).selectExpr(
            f"{key_hash} AS hash"
        )
        hot_hashes = hashes.freqItems(["hash"], HOT_KEY_FRACTION).first()[0]
        is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes) or 'NULL'})"
        num_salts = get_shuffle_partitions(facts.sparkSession)
        salted = facts.selectExpr(
            "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
        )
        salt_expr = f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
        replicated = self._hinted(self.table.selectExpr("*", salt_expr))
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")

    def _hinted(self, df: DataFrame) -> DataFrame:
        """Add a join hint based on the measured size, since Spark's estimate can be far off."""
        if self.fits:
            return F.broadcast(df)
        bytes_per_task = self.size / get_shuffle_partitions(df.sparkSession)
        return df.hint(
            "shuffle_hash" if bytes_per_task <= HASHED_BYTES_PER_TASK else "merge"
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _field_size_sql(field: StructField) -> str:
    """Return SQL that estimates the field's size in bytes for one row."""
    data_type = field.dataType
    name = f"`{field.name}`"
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({name}), 0)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"24L + 2L * coalesce(octet_length(to_json({name})), 0)"
    return "8L"
