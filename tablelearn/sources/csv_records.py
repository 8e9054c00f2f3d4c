"""CSV parsing that prevents a malformed record from corrupting other records.

Quoting follows RFC 4180. Spark's CSV source either cannot read a line break inside quotes, or reads
each file in one task and lets an unclosed quote consume subsequent records. Here every file is
split across tasks as plain lines. A multiline record begins and ends with a line that has an odd
number of quotes. Such lines, and those with too few commas for a record, are *fragments*. Only
fragments are shuffled into blocks for merging; all other lines stay in their input partition. An
entire file is shuffled only if one of its multiline records may contain a non-fragment line.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.text import is_full_match, string_literal
from tablelearn.operators.lookup import LookupTable
from tablelearn.runtime.frames import union_by_name, aggregate_by
from tablelearn.runtime.scratch import observe_metrics, pin_measuring
from tablelearn.sources.text_files import number_lines, scan_lines

# A quote that is still open after this many lines is treated as unclosed.
MAX_RECORD_LINES = 1000
BLOCK_LINES = 100_000

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_WITHOUT_LETTER_PATTERN = r"(?:\A|,)[^,\p{L}]*+(?:,|\z)"


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files whose records are expected to have ``width`` fields.

    ``outline`` is a checkpointed sparse index of ``lines``, and ``files`` holds ``(path, header)``.
    """

    lines: DataFrame
    outline: DataFrame
    files: LookupTable
    width: int
    open_quotes: int
    usual_header: str | None

    @classmethod
    def at(cls, spark: SparkSession, folder: str, width: int) -> CsvFolder:
        """Scan all files once. A file's first line is a header if every field contains a letter."""
        lines = scan_lines(spark, folder)
        has_open_quote = _ends_inside_quotes("line")
        line_index, quote_metrics = pin_measuring(
            _build_sparse_line_index(lines, width),
            open_quotes=f"count_if({has_open_quote})",
        )
        candidates = line_index.where(
            f"start = 0 AND (line IN ('', char(13))) IS NOT TRUE OR {has_open_quote}"
        )
        header_candidate = f"if({_may_be_header('line')}, line, NULL)"
        header_expr = _strip_carriage_return(
            f"min_by({header_candidate}, if(start = 0, serial, NULL))"
        )
        headers, observation = observe_metrics(
            aggregate_by(candidates, ["path"], header=header_expr),
            {"usual_header": "mode(header)"},
        )
        files = LookupTable.of(headers)
        return cls(lines, line_index, files, width, **quote_metrics, **observation.get)

    def records(self) -> DataFrame:
        """Return ``(path, header, record)`` for all files, each of which must have a header.

        Blank lines and copies of a file's header are dropped. Every other line belongs to exactly
        one record. When a merge is ambiguous, records with ``width`` fields take precedence.
        """
        # Only join files whose header differs from the most common, so the rest need no shuffle.
        default_header = f"string(X'{(self.usual_header or '').encode().hex()}')"
        header_overrides = self.files.where(f"header != {default_header}")
        records = header_overrides.attach(
            union_by_name(self._parts()), ["path"], keys_like=self.lines
        ).selectExpr(
            "path",
            f"coalesce(header, {default_header})",
            _strip_carriage_return("line"),
        )
        return records.toDF("path", "header", "record").where(
            "record NOT IN ('', header)"
        )

    def _parts(self) -> list[DataFrame]:
        """Return ``(path, line)`` DataFrames whose union has one row per record."""
        lines = self.lines.select("path", "line")
        is_fragment = _is_fragment("line", self.width)
        if not self.open_quotes:
            return [lines]
        fragments = number_lines(self.outline, is_pinned=True).where(is_fragment)
        merged_df, metrics = pin_measuring(
            _merge_multiline_records(fragments, self.width),
            gaps="count_if(line IS NULL)",
        )
        parts = [lines.where(f"NOT {is_fragment}"), merged_df]
        if not metrics["gaps"]:
            return parts

        files_with_gaps = LookupTable.of(
            aggregate_by(merged_df.where("line IS NULL"), ["path"], gaps="count(1)")
        )
        reprocessed_df = _merge_multiline_records(
            number_lines(files_with_gaps.attach(self.lines, ["path"], "semi")),
            self.width,
        )
        if files_with_gaps.rows == self.files.rows:
            return [reprocessed_df]
        remaining_df = files_with_gaps.attach(
            union_by_name(parts), ["path"], keys_like=lines
        ).where("gaps IS NULL")
        return [remaining_df.drop("gaps"), reprocessed_df]


def parse_csv_fields(record: str) -> str:
    """Return SQL for the unquoted fields of a record, or null if its quoting is malformed."""
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    fields = f"regexp_extract_all({record} || ',', {string_literal(f'({_FIELD_PATTERN}),')}, 1)"
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {is_full_match(record, _RECORD_PATTERN)}
            THEN transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field))
        END"""


def _ends_inside_quotes(line: str) -> str:
    return f"""(contains({line}, '"') AND regexp_count({line}, '"') % 2 = 1)"""


def _is_fragment(line: str, width: int) -> str:
    has_too_few_commas = f"substring_index({line}, ',', {width - 1}) = {line}"
    return f"({has_too_few_commas} OR {_ends_inside_quotes(line)})"


def _may_be_header(line: str) -> str:
    return f"({line} NOT RLIKE {string_literal(_FIELD_WITHOUT_LETTER_PATTERN)})"


def _strip_carriage_return(line: str) -> str:
    return f"if(endswith({line}, char(13)), left({line}, length({line}) - 1), {line})"


def _build_sparse_line_index(lines: DataFrame, width: int) -> DataFrame:
    """Return the scanned lines that are fragments or header candidates.

    Of each split's other lines, only the first and last are kept, as nulls, to mark its boundaries.
    """
    is_candidate = (
        f"{_is_fragment('line', width)} OR start = 0 AND {_may_be_header('line')}"
    )
    masked_df = lines.withColumn("line", F.expr(f"if({is_candidate}, line, NULL)"))
    grouped_df = aggregate_by(
        masked_df.selectExpr("*", "if(line IS NULL, NULL, serial) AS own_serial"),
        ["path", "start", "own_serial", "line"],
        serials="array_distinct(array(min(serial), max(serial)))",
    )
    return grouped_df.selectExpr("line", "path", "start", "explode(serials) AS serial")


def _merge_multiline_records(numbered_lines: DataFrame, width: int) -> DataFrame:
    """Merge the lines of each record into one ``(path, line)`` row, using overlapping blocks.

    A block emits only a null line if a record in it may span lines missing from ``numbered_lines``.
    """
    block_lines = BLOCK_LINES
    max_lines = MAX_RECORD_LINES
    first_block, last_block = (
        f"(line_id {sign} {2 * max_lines}) DIV {block_lines}" for sign in "-+"
    )
    blocks = numbered_lines.selectExpr(
        "path",
        "line_id",
        "binary(line) AS line",
        f"explode(sequence({first_block}, {last_block})) AS block",
    )

    def merge_block(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("line_id")
        lines = sorted_block["line"].combine_chunks()
        ids = sorted_block["line_id"].to_numpy()
        multiline_records = _find_multiline_records(lines, ids, width, max_lines)
        if multiline_records is None:
            return pa.table(
                {"path": sorted_block["path"][:1], "line": pa.nulls(1, lines.type)}
            )
        keep_mask = ids // block_lines == sorted_block["block"].to_numpy()
        replace_mask = np.zeros(len(lines), bool)
        records = []
        for start, end, record in sorted(multiline_records):
            replace_mask[start], keep_mask[start + 1 : end + 1] = True, False
            records.append(record)
        lines = pc.replace_with_mask(lines, replace_mask, pa.array(records, lines.type))
        return pa.table({"path": sorted_block["path"], "line": lines}).filter(keep_mask)

    merged_df = blocks.groupBy("path", "block").applyInArrow(
        merge_block, "path string, line binary"
    )
    return merged_df.selectExpr("path", "string(line) AS line")


def _find_multiline_records(
    lines: pa.Array, ids: np.ndarray, width: int, max_lines: int
) -> list[tuple[int, int, bytes]] | None:
    """Return the start index, end index and text of each correctly quoted multiline record.

    A record with the wrong field count is accepted only if it shares no line with a valid record.
    Return None if a correctly quoted record has a gap in its ``ids``. Other gaps are safe to
    ignore, since lines with an even number of quotes cannot fix the quoting around them.
    """
    odd_quote_indices = np.flatnonzero(
        pc.count_substring(lines, '"').to_numpy() % 2
    ).tolist()
    valid_records, malformed_records = [], []
    for start, end in pairwise(odd_quote_indices):
        if ids[end] - ids[start] < max_lines:
            record_lines = lines[start : end + 1].to_pylist()
            field_count = _count_fields(record := b"\n".join(record_lines))
            if field_count and ids[end] - ids[start] > end - start:
                return None
            if field_count == width:
                valid_records.append((start, end, record))
            elif field_count and width not in map(_count_fields, record_lines):
                malformed_records.append((start, end, record))
    used_indices, records = set(), []
    for start, end, record in valid_records + malformed_records:
        if used_indices.isdisjoint((start, end)):
            used_indices.update((start, end))
            records.append((start, end, record))
    return records


def _count_fields(record: bytes) -> int:
    """Return the number of fields in a record, or 0 if its quoting is malformed."""
    if not re.fullmatch(_RECORD_PATTERN.encode(), record.removesuffix(b"\r")):
        return 0
    return 1 + sum(unquoted.count(b",") for unquoted in record.split(b'"')[::2])
