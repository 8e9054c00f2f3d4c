"""SQL expressions for cleaning and validating raw text fields."""

from __future__ import annotations

# Characters treated as padding: U+0000 through U+0020 (space).
TRIM_CHARS = "".join(map(chr, range(0x21)))


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_padding(text: str) -> str:
    """Trim leading and trailing ``TRIM_CHARS`` from ``text``."""
    return f"btrim({text}, CAST(X'{TRIM_CHARS.encode().hex()}' AS STRING))"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches the regex ``pattern``."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {string_literal(anchored_pattern)})"


def parse_double(text: str) -> str:
    """Parse ``text`` as a double, or null if invalid. Adding zero normalises -0.0 to 0.0."""
    return f"(try_cast({text} AS DOUBLE) + 0D)"


def url_decode(text: str) -> str:
    """URL-decode ``text`` (``+`` as space, ``%XX`` as UTF-8), or null if an escape is truncated."""
    return f"try_url_decode({text})"
