"""One-hot encoding using a vocabulary that is derived from the data and may grow with it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import aggregate_by


def build_vocabulary(df: DataFrame, fields: Mapping[int, str]) -> DataFrame:
    """Index the non-null values of string columns as ``(field, category, slot, occurrences)``.

    ``fields`` maps each field ID to its column name. Slots are consecutive indices starting at 0,
    ordered by field ID and then by category in code point order.
    """
    map_entries = ", ".join(
        f"{field_id}, `{column}`" for field_id, column in fields.items()
    )
    categories = df.selectExpr(
        f"explode(map({map_entries})) AS (field, category)"
    ).dropna()
    category_counts = aggregate_by(
        categories, ["field", "category"], occurrences="count(1)"
    )
    indexed = with_running_totals(
        category_counts, [], ["field", "category"], entries="1L"
    )
    return indexed.selectExpr(
        "field", "category", "running_entries - 1 AS slot", "occurrences"
    )


def encode_slots(
    df: DataFrame, fields: Mapping[int, str], vocabulary: DataFrame
) -> DataFrame:
    """Add ``slots`` (each row's one-hot indices, ascending) and ``width`` (the vocabulary size).

    Null and out-of-vocabulary values are skipped.
    """
    lookup = LookupTable.of(vocabulary.select("field", "category", "slot"))
    encoded = df
    for field_id, column in fields.items():
        field_lookup = lookup.where(f"field = {field_id}")
        slot_lookup = field_lookup.select(
            f"category AS `{column}`", f"slot AS _slot_{field_id}"
        )
        encoded = slot_lookup.attach(encoded, [column], keys_like=df)
    slot_columns = ", ".join(f"_slot_{field_id}" for field_id in sorted(fields))
    return encoded.selectExpr(
        *(f"`{column}`" for column in df.columns),
        f"array_compact(array({slot_columns})) AS slots",
        f"{lookup.rows}L AS width",
    )
