"""One-hot encoding with a fixed layout of feature vector slots.

Records are first encoded in a *compact* form, with one number per field. Deduplication,
checkpoints and dot products use that form, and it is expanded to the full vector only where that
vector is consumed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablelearn.functions.text import string_literal


@dataclass(frozen=True)
class _Field:
    column: str
    slot: int

    @property
    def code(self) -> str:
        """The name of the field's column in the compact form."""
        return f"code_{self.slot}"


@dataclass(frozen=True)
class NumericField(_Field):
    """A numeric column that is copied to ``slot``. Nulls are encoded as 0."""

    def encode(self) -> str:
        """Return SQL for the compact value."""
        return f"coalesce(CAST(`{self.column}` AS DOUBLE), 0D)"

    def slot_values(self) -> dict[int, str]:
        """Map each of the field's slots to a SQL expression for its value."""
        return {self.slot: self.code}

    def entry(self) -> tuple[str, str]:
        """Return SQL for the sparse ``(index, value)`` entry of a non-zero compact value."""
        return str(self.slot), self.code

    def slot_names(self) -> dict[int, str]:
        """Map each of the field's slots to its feature name."""
        return {self.slot: self.column}


@dataclass(frozen=True)
class CategoricalField(_Field):
    """A string column whose ``levels`` map to consecutive slots starting at ``slot``.

    Unknown values are encoded as all zeros.
    """

    levels: Sequence[str]

    def encode(self) -> str:
        """Return SQL for the 1-based level index, or 0 for an unknown value."""
        levels = ", ".join(map(string_literal, self.levels))
        return f"CAST(coalesce(array_position(array({levels}), `{self.column}`), 0) AS INT)"

    def slot_values(self) -> dict[int, str]:
        """Map each of the field's slots to a SQL expression for its value."""
        return {
            self.slot + index: f"CAST({self.code} = {index + 1} AS DOUBLE)"
            for index in range(len(self.levels))
        }

    def entry(self) -> tuple[str, str]:
        """Return SQL for the sparse ``(index, value)`` entry of a non-zero compact value."""
        return f"{self.code} + {self.slot - 1}", "1D"

    def slot_names(self) -> dict[int, str]:
        """Map each of the field's slots to its feature name."""
        return {
            slot: f"{self.column}={level}"
            for slot, level in enumerate(self.levels, self.slot)
        }


@dataclass(frozen=True)
class FeatureLayout:
    """A mapping from fields to feature vector slots. Unassigned slots are always 0."""

    width: int
    fields: Sequence[NumericField | CategoricalField]

    def __post_init__(self) -> None:
        slot_counts = Counter(
            slot for field in self.fields for slot in field.slot_values()
        )
        if duplicates := sorted(
            slot for slot, count in slot_counts.items() if count > 1
        ):
            raise ValueError(f"slots {duplicates} have more than one meaning")
        if out_of_bounds := sorted(
            slot for slot in slot_counts if not 0 <= slot < self.width
        ):
            raise ValueError(
                f"slots {out_of_bounds} lie outside a vector of width {self.width}"
            )

    @classmethod
    def of_numbers(cls, columns: Sequence[str]) -> FeatureLayout:
        """Build a layout that assigns numeric columns to consecutive slots."""
        return cls(
            len(columns),
            [NumericField(column, slot) for slot, column in enumerate(columns)],
        )

    def names(self) -> list[str]:
        """Return the feature name of each slot, such as ``age`` or ``job=student``."""
        names = {
            slot: name
            for field in self.fields
            for slot, name in field.slot_names().items()
        }
        return [names.get(slot, f"unused_{slot}") for slot in range(self.width)]

    def compact(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` expressions, followed by the compact value of each field.

        Two records have the same compact values if and only if they have the same feature vector.
        The SQL returned by the other methods references these columns.
        """
        return df.selectExpr(
            *passthrough, *(f"{f.encode()} AS {f.code}" for f in self.fields)
        )

    def dense(self) -> str:
        """Return SQL for the dense feature vector, an array of ``width`` doubles."""
        values = {
            slot: sql
            for field in self.fields
            for slot, sql in field.slot_values().items()
        }
        return (
            f"array({', '.join(values.get(slot, '0D') for slot in range(self.width))})"
        )

    def sparse(self) -> tuple[str, str]:
        """Return SQL for the index and value arrays of the non-zero slots, in ascending order."""
        entries = self._entries()
        indices = ", ".join(
            f"if({code} != 0, {slot}, NULL)" for code, slot, _ in entries
        )
        values = ", ".join(
            f"if({code} != 0, {value}, NULL)" for code, _, value in entries
        )
        return f"array_compact(array({indices}))", f"array_compact(array({values}))"

    def dot(self, weights: str) -> str:
        """Return SQL for the dot product with the array ``weights``.

        The expression has one term per field rather than one per slot.
        """
        terms = (
            f"if({code} != 0, get({weights}, {slot}) * {value}, 0D)"
            for code, slot, value in self._entries()
        )
        return f"({' + '.join(terms)})"

    def _entries(self) -> list[tuple[str, str, str]]:
        sorted_fields = sorted(self.fields, key=lambda field: field.slot)
        return [(field.code, *field.entry()) for field in sorted_fields]
