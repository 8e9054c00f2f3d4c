"""Read and write flight records as CSV files with a header row."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import is_full_match, string_literal
from tablelearn.operators.lookup import LookupTable
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.threads import run_concurrently
from tablelearn.sources.csv_records import CsvFolder, parse_csv_fields
from tablelearn.sources.tables import FLIGHT_FIELDS

# RFC 4180 quoting: the double quote is the only escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Inferable types, from narrowest to widest.
_TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Characters stripped from lowercased column names before matching.
_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"
_DEFAULT_POSITIONS_SQL = f"sequence(0, {len(FLIGHT_FIELDS) - 1})"
_RAW_FIELD_EXPRS = {
    name: f"get(texts, {index})" for index, name in enumerate(FLIGHT_FIELDS)
}


class SchemaError(ValueError):
    """Raised when the input does not match the flight schema."""


def read_flight_csv(
    spark: SparkSession, folder: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Read each record as 17 typed fields plus ``status``, ``path``, raw ``record`` and ``texts``.

    The status is ``accepted``, ``incomplete`` (a field is empty), or a parse error: ``quote``,
    ``field_count`` or ``number``. All typed fields of a malformed record are null. Values are cast
    to the types declared in the flight schema, so a code like ``007`` stays a string.

    Columns are resolved from each file's header, ignoring case and punctuation, and ``aliases``
    maps alternative names to fields. If all 17 names are recognized, they may appear in any order.
    Otherwise columns are resolved by position, provided that every recognized name is in its
    expected position. Any other header raises :class:`SchemaError`.
    """
    source = CsvFolder.at(spark, folder, len(FLIGHT_FIELDS))
    headers_df = aggregate_by(source.files.table, ["header"], path="min(path)")
    positions_df = headers_df.selectExpr(
        "*", f"{_field_positions_sql(aliases or {})} AS places"
    )
    # Headers in schema order need no lookup. If that covers every header, Spark drops the join.
    layouts, records_df = run_concurrently(
        spark,
        lambda: LookupTable.of(
            positions_df.where(f"NOT places <=> {_DEFAULT_POSITIONS_SQL}")
        ),
        source.records,
    )
    invalid_headers_df = layouts.table.where("places IS NULL").selectExpr(
        "path", "left(header, 500)"
    )
    if layouts.rows and (invalid_header := invalid_headers_df.first()):
        raise SchemaError(
            "not flight records: {} has the header {!r}".format(*invalid_header)
        )

    header_lookup = layouts.select("header", "places")
    reorder_expr = f"""CASE
        WHEN array_size(fields) != {len(FLIGHT_FIELDS)} THEN array()
        WHEN places IS NULL OR fields IS NULL THEN fields
        ELSE transform(places, place -> fields[place]) END"""
    raw_fields_expr = f"transform(array({parse_csv_fields('record')}), fields -> {reorder_expr})[0] AS texts"
    parsed_df = header_lookup.attach(records_df, ["header"]).selectExpr(
        "path", "record", raw_fields_expr
    )
    cast_exprs = (
        f"if({_RAW_FIELD_EXPRS[name]} = '', NULL, try_cast({_RAW_FIELD_EXPRS[name]} AS {dtype})) AS {name}"
        for name, dtype in FLIGHT_FIELDS.items()
    )
    non_null_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in FLIGHT_FIELDS
    )
    status_expr = f"""CASE
        WHEN values_read = {len(FLIGHT_FIELDS)} THEN 'accepted'
        WHEN texts IS NULL THEN 'quote'
        WHEN array_size(texts) = 0 THEN 'field_count'
        WHEN array_size(array_remove(texts, '')) > values_read THEN 'number'
        ELSE 'incomplete' END AS status"""
    validated_df = parsed_df.selectExpr("*", *cast_exprs).selectExpr(
        "*", f"{non_null_count_expr} AS values_read", status_expr
    )
    value_exprs = (
        f"if(status = 'number', NULL, {name}) AS {name}" for name in FLIGHT_FIELDS
    )
    return validated_df.selectExpr(*value_exprs, "status", "path", "record", "texts")


def build_type_inference_aggs() -> dict[str, str]:
    """Build one SQL aggregate per field that gives its inferred type's widening-order index."""

    def narrowest_type_sql(name: str) -> str:
        raw_expr = _RAW_FIELD_EXPRS[name]
        fallback_expr = f"""CASE
            WHEN coalesce({raw_expr}, '') = '' THEN NULL
            WHEN NOT {is_full_match(raw_expr, _DECIMAL_PATTERN)} THEN 3
            WHEN try_cast({raw_expr} AS INT) IS NOT NULL THEN 0
            WHEN try_cast({raw_expr} AS BIGINT) IS NOT NULL THEN 1
            ELSE 2 END"""
        # Fast path: the typed value is usually enough. Digits, signs and '.' all sort before ':'.
        if FLIGHT_FIELDS[name] == "string":
            return f"if({name} >= ':', 3, {fallback_expr})"
        return f"if({name} >= -1e9 AND {name} <= 1e9, 0, {fallback_expr})"

    return {
        name: f"coalesce(max({narrowest_type_sql(name)}), 3)" for name in FLIGHT_FIELDS
    }


def build_schema_report(type_indices: Mapping[str, int]) -> dict[str, dict[str, str]]:
    """Return the ``inferred`` types, listing those wider than declared as ``unexpected``.

    A field that is empty in every record is inferred as a string.
    """
    inferred = {
        name: _TYPE_WIDENING_ORDER[index] for name, index in type_indices.items()
    }
    widened_fields = (
        name
        for name, dtype in FLIGHT_FIELDS.items()
        if type_indices[name] > _TYPE_WIDENING_ORDER.index(dtype)
    )
    return {
        "inferred": inferred,
        "unexpected": {name: inferred[name] for name in widened_fields},
    }


def write_flight_csv(flights_df: DataFrame, folder: str) -> None:
    """Write CSV that round-trips via :func:`read_flight_csv`, except empty strings become null."""
    flights_df.select(*FLIGHT_FIELDS).write.options(**_CSV_OPTIONS).csv(folder)


def validate_flight_schema(flights_df: DataFrame) -> None:
    """Raise :class:`SchemaError` unless column names and types exactly match the flight schema."""
    if differences := sorted(set(flights_df.dtypes) ^ set(FLIGHT_FIELDS.items())):
        raise SchemaError(f"not flight records: these fields differ: {differences}")


def _field_positions_sql(aliases: Mapping[str, str]) -> str:
    """Build SQL for each flight field's position in ``header``, or null for an invalid header."""
    fields = list(FLIGHT_FIELDS)
    if unknown := sorted(set(aliases.values()) - set(fields)):
        raise SchemaError(
            f"aliases name fields that the flight record lacks: {unknown}"
        )
    index_by_name = {
        re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower()): fields.index(field)
        for name, field in [*zip(fields, fields, strict=True), *aliases.items()]
    }
    cases = " ".join(
        f"WHEN {string_literal(name)} THEN {index}"
        for name, index in index_by_name.items()
    )
    field_indices_expr = f"""
        transform({parse_csv_fields("replace(header, decode(X'EFBBBF', 'UTF-8'), '')")}, name ->
            CASE regexp_replace(lower(name), '{_NON_ALPHANUMERIC_PATTERN}', '') {cases} ELSE -1 END)"""
    return f"""
        transform(array({field_indices_expr}), meant -> CASE
            WHEN sort_array(meant) = {_DEFAULT_POSITIONS_SQL}
                THEN transform({_DEFAULT_POSITIONS_SQL}, field -> int(array_position(meant, field)) - 1)
            WHEN transform(meant, (field, place) -> if(field = -1, place, field)) = {_DEFAULT_POSITIONS_SQL}
                THEN {_DEFAULT_POSITIONS_SQL}
            END)[0]"""
