"""Validation and parsing of delimited text, given as a DataFrame of ``(line_id, line)``.

Lines are split at every separator, even inside quotes, and each field is trimmed. Parsing uses
only row-level built-in expressions, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions import text
from tablelearn.functions.numeric import is_finite

# Field validation errors in priority order. A line with several errors reports the first of these.
FIELD_ERROR_TYPES = ("number", "label", "flag", "url")

# A line of at most this many bytes cannot hold enough digits to overflow a double.
_PLAIN_LINE_BYTES = 300


@dataclass(frozen=True)
class FieldType:
    """Parsing and validation rules for one type of field.

    ``read`` and ``is_valid`` map SQL for the trimmed field to SQL for its value and its validity.
    ``plain`` is a regular expression for the common valid formats, without padding, in which
    ``SEP`` stands for the separator. As a fast path, a line of such fields is accepted with one
    regex match; only the remaining lines are trimmed and validated field by field.
    """

    plain: str
    read: Callable[[str], str] = str
    fault: str | None = None
    is_valid: Callable[[str], str] | None = None


def _is_number(field: str) -> str:
    decimal_pattern = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    return f"({text.is_full_match(field, decimal_pattern)} AND {is_finite(text.parse_double(field))})"


TEXT = FieldType(plain=r"(?![\x00-\x20])[^SEP]*(?<![\x00-\x20])")
NUMBER = FieldType(
    plain=r"-?[0-9]+(?:\.[0-9]+)?",
    read=text.parse_double,
    fault="number",
    is_valid=_is_number,
)
FLAG = FieldType(
    plain="[01]",
    read=lambda field: f"CAST({field} = '1' AS INT)",
    fault="flag",
    is_valid=lambda field: f"({field} IN ('0', '1'))",
)
URL = FieldType(
    plain=r"(?:[^SEP%\x00-\x20]+|%\p{XDigit}{2})*+",
    read=text.url_decode,
    fault="url",
    is_valid=lambda field: text.is_full_match(field, r"(?:[^%]++|%\p{XDigit}{2})*+"),
)


def null_if_invalid(field_type: FieldType) -> FieldType:
    """Wrap ``field_type`` to parse invalid values as null instead of rejecting the line."""

    def parse_or_null(field: str) -> str:
        return f"if({field_type.is_valid(field)}, {field_type.read(field)}, NULL)"

    return (
        FieldType(field_type.plain, parse_or_null)
        if field_type.is_valid
        else field_type
    )


def make_label_type(*allowed_values: str) -> FieldType:
    """Create a text field type that accepts only ``allowed_values``."""
    return FieldType(
        plain=f"(?:{'|'.join(map(re.escape, allowed_values))})",
        fault="label",
        is_valid=lambda field: f"({field} IN ({', '.join(map(text.string_literal, allowed_values))}))",
    )


class BadLineError(ValueError):
    """Raised in strict mode when a feed contains an invalid line other than a header."""


@dataclass(frozen=True)
class Feed:
    """The schema and format of one type of delimited file.

    ``fields`` lists the fields in order. Lines may omit one interior run of ``optional`` fields.
    ``header`` holds the leading fields that identify a header line, wherever it occurs.
    """

    name: str
    separator: str
    fields: dict[str, FieldType]
    header: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    drop_quotes: bool = False

    @property
    def table(self) -> str:
        """The name of the table that holds the feed's lines in a data directory."""
        return f"{self.name}_lines"

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse valid lines into ``line_id`` and one typed column per field, null if omitted."""
        slow_path = f"filter(array({self._trimmed_pieces()}), pieces -> {self._fault()} IS NULL)"
        accepted_expr = f"if({self._is_plain()}, array({self._pieces()}), {slow_path})"
        # Exploding an array of zero or one split lines acts as a filter. A real filter would be
        # pushed down below the split, re-evaluating it for every field the predicate references.
        return (
            self._with_content(lines)
            .selectExpr("line_id", f"explode({accepted_expr}) AS pieces")
            .selectExpr("line_id", *self._values())
        )

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return invalid lines and headers as ``(feed, line_id, line, field_count, reason)``."""
        errors_expr = (
            f"transform(array({self._trimmed_pieces()}), pieces -> {self._fault()})"
        )
        return self._with_content(lines).selectExpr(
            *self._line_facts(),
            f"explode(if({self._is_plain()}, NULL, array_compact({errors_expr}))) AS reason",
        )

    def checked(self, lines: DataFrame) -> DataFrame:
        """Validate all lines in one pass, for jobs that need both records and rejected lines.

        A valid line has its typed fields and a null ``rejection``. A rejected line has null fields
        and its row from :meth:`rejected` in the ``rejection`` struct.
        """
        fast_path = f"array(struct({self._pieces()} AS pieces, string(NULL) AS reason))"
        validation_lambda = (
            f"pieces -> struct(pieces AS pieces, {self._fault()} AS reason)"
        )
        slow_path = f"transform(array({self._trimmed_pieces()}), {validation_lambda})"
        rejection_expr = (
            f"if(reason IS NULL, NULL, struct({', '.join(self._line_facts())}, reason))"
        )
        return (
            self._with_content(lines)
            .selectExpr(
                "line_id",
                "line",
                f"inline(if({self._is_plain()}, {fast_path}, {slow_path}))",
            )
            .selectExpr("line_id", "if(reason IS NULL, pieces, NULL)", rejection_expr)
            .toDF("line_id", "pieces", "rejection")
            .selectExpr("line_id", *self._values(), "rejection")
        )

    def quarantined(self, lines: DataFrame) -> DataFrame:
        """Return the rejected lines that need review, which is all of them except headers."""
        return self.rejected(lines).where("reason != 'header'")

    def require_clean(self, lines: DataFrame) -> None:
        """Raise :class:`BadLineError` for the first line that would be quarantined."""
        first_invalid = (
            self.quarantined(lines)
            .select("line_id", "reason")
            .orderBy("line_id")
            .first()
        )
        if first_invalid is not None:
            raise BadLineError(
                f"{self.name} line {first_invalid.line_id} is bad: {first_invalid.reason}"
            )

    def _values(self) -> list[str]:
        return [
            f"{field_type.read(self._field(name))} AS `{name}`"
            for name, field_type in self.fields.items()
        ]

    def _line_facts(self) -> list[str]:
        field_count = f"size(split(line, {text.string_literal(re.escape(self.separator))})) AS field_count"
        return [
            f"{text.string_literal(self.name)} AS feed",
            "line_id",
            "line",
            field_count,
        ]

    def _shapes(self) -> list[list[str]]:
        """Return the field names of each allowed line layout."""
        required_fields = [name for name in self.fields if name not in self.optional]
        return (
            [list(self.fields), required_fields] if self.optional else [required_fields]
        )

    def _with_content(self, lines: DataFrame) -> DataFrame:
        content = (
            "if(endswith(line, char(13)), trim(TRAILING char(13) FROM line), line)"
        )
        if self.drop_quotes:
            content = f"replace({content}, '\"', '')"
        return lines.selectExpr("line_id", "line", f"{content} AS content")

    def _pieces(self) -> str:
        """Return SQL to split the line. Extra fields stay unsplit, as they invalidate it anyway."""
        return f"split(content, {text.string_literal(re.escape(self.separator))}, {len(self.fields) + 1})"

    def _trimmed_pieces(self) -> str:
        return f"transform({self._pieces()}, piece -> {text.trim_padding('piece')})"

    def _field(self, name: str) -> str:
        """Return SQL to extract one field from the split line in ``pieces``."""
        layouts = self._shapes()
        positions = {
            len(layout): layout.index(name) for layout in layouts if name in layout
        }
        if len(positions) == len(layouts) and len(set(positions.values())) == 1:
            return f"get(pieces, {layouts[0].index(name)})"
        cases = " ".join(
            f"WHEN {count} THEN {index}" for count, index in positions.items()
        )
        return f"get(pieces, CASE size(pieces) {cases} END)"

    def _is_plain(self) -> str:
        pattern = ""
        for is_optional, names in groupby(
            self.fields, lambda name: name in self.optional
        ):
            group_pattern = "".join(f"SEP{self.fields[name].plain}" for name in names)
            pattern += f"(?:{group_pattern})?" if is_optional else group_pattern
        pattern = pattern.removeprefix("SEP").replace("SEP", re.escape(self.separator))
        is_short = f"octet_length(content) <= {_PLAIN_LINE_BYTES}"
        return f"{is_short} AND {text.is_full_match('content', pattern)}"

    def _fault(self) -> str:
        """Return SQL for the rejection reason of the line in ``pieces``, or null if it is valid."""
        checks = [("blank", f"line IS NULL OR {text.trim_padding('line')} = ''")]
        if self.header:
            header_literals = ", ".join(map(text.string_literal, self.header))
            checks.append(
                (
                    "header",
                    f"slice(pieces, 1, {len(self.header)}) = array({header_literals})",
                )
            )
        allowed_counts = ", ".join(str(len(layout)) for layout in self._shapes())
        checks.append(("field_count", f"size(pieces) NOT IN ({allowed_counts})"))
        types_to_validate = dict.fromkeys(
            field_type for field_type in self.fields.values() if field_type.fault
        )
        for field_type in sorted(
            types_to_validate, key=lambda t: FIELD_ERROR_TYPES.index(t.fault)
        ):
            fields = ", ".join(
                self._field(n) for n in self.fields if self.fields[n] is field_type
            )
            is_invalid = f"field -> NOT {field_type.is_valid('field')}"
            checks.append((field_type.fault, f"exists(array({fields}), {is_invalid})"))
        cases = " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in checks
        )
        return f"CASE {cases} END"


def drop_min_or_max_line(lines: DataFrame, largest: bool) -> DataFrame:
    """Drop every occurrence of the lexicographically smallest or largest line.

    This removes the header from unordered lines, provided that it sorts before or after all
    records. Other duplicate lines are preserved.
    """
    header = (
        lines.select("line").dropna().orderBy("line", ascending=not largest).limit(1)
    )
    return lines.where(F.col("line") != header.scalar())
