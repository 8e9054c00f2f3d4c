"""DuckDB reference queries for :mod:`tablelearn.plans.feeds`, plus shared feed parsing SQL.

Feed formats are redefined here by field position, independently of the library's own definitions.
"""

from __future__ import annotations

from collections.abc import Iterable

_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _validated_lines_sql(
    feed: str,
    separator: str,
    field_counts: str,
    numeric_fields: str = "[]::VARCHAR[]",
    header: str = "NULL",
    rules: str = "",
    text: str = "line",
) -> str:
    """Build SQL parsing lines into fields ``f``, numeric casts ``n`` and a ``reason`` if invalid."""
    return f"""(
    SELECT '{feed}' AS feed, line_id, line, f, [try_cast(v AS DOUBLE) + 0 FOR v IN f] AS n,
        CASE WHEN regexp_replace(line, '{_TRIM_PATTERN}', '', 'g') = '' THEN 'blank'
            WHEN f[1:2] = {header} THEN 'header'
            WHEN len(f) NOT IN ({field_counts}) THEN 'field_count'
            WHEN len([v FOR v IN {numeric_fields} IF NOT (regexp_full_match(v, '{_NUMBER_PATTERN}')
                AND coalesce(isfinite(try_cast(v AS DOUBLE)), false))]) > 0 THEN 'number'
            {rules} END AS reason
    FROM (
        SELECT *, [regexp_replace(v, '{_TRIM_PATTERN}', '', 'g')
                   FOR v IN string_split({text}, '{separator}')] AS f
        FROM {feed}_lines))"""


def _one_hot_sql(field_index: int, categories: str) -> str:
    return f"[(f[{field_index + 1}] = level)::DOUBLE FOR level IN string_split('{categories}', ' ')]"


def _examples_sql(lines_sql: str, label_expr: str, feature_exprs: Iterable[str]) -> str:
    return f"""(
    SELECT feed, line_id, ({label_expr})::DOUBLE AS label, flatten([{", ".join(feature_exprs)}]) AS features
    FROM {lines_sql} WHERE reason IS NULL)"""


CREDIT_LINES = _validated_lines_sql(
    "credit",
    ",",
    "16",
    "list_select(f, [2, 3, 8, 11, 14, 15])",
    rules="WHEN f[16] NOT IN ('+', '-') THEN 'label'",
)
DEPOSIT_LINES = _validated_lines_sql(
    "deposit",
    ";",
    "17, 22",
    "list_concat(list_select(f, [1, 6, 10, 12, 13, 14, 15]), f[17:-2])",
    header="['age', 'job']",
    rules="WHEN f[-1] NOT IN ('yes', 'no') THEN 'label'",
    text="replace(line, '\"', '')",
)
MARKET_LINES = _validated_lines_sql(
    "market", ",", "10", "f[2:9]", header="""['""', '"Year"']"""
)
HOUSING_LINES = _validated_lines_sql(
    "housing", ",", "15", "f[2:15]", header="['id', 'crim']"
)
AUTO_LINES = _validated_lines_sql(
    "auto", ",", "9", "f[1:8]", header="['mpg', 'cylinders']"
)
MOVIE_LINES = _validated_lines_sql(
    "movie",
    "|",
    "24",
    rules="""WHEN NOT list_has_all(['0', '1'], f[6:24]) THEN 'flag'
        WHEN contains(regexp_replace(f[5], '%[0-9a-fA-F]{2}', 'x', 'g'), '%') THEN 'url'""",
)

CREDIT_EXAMPLES = _examples_sql(
    CREDIT_LINES,
    "f[16] = '-'",
    [
        _one_hot_sql(0, "b a"),
        "n[2:3]",
        _one_hot_sql(3, "u y l t"),
        _one_hot_sql(4, "g p gg"),
        _one_hot_sql(5, "c d cc i j k m r q w x e aa ff"),
        _one_hot_sql(6, "v h bb j n z dd ff o"),
        "[n[8]]",
        _one_hot_sql(8, "t f"),
        _one_hot_sql(9, "t f"),
        "[n[11]]",
        _one_hot_sql(11, "t f"),
        _one_hot_sql(12, "g p s"),
        "n[14:15]",
    ],
)
DEPOSIT_EXAMPLES = _examples_sql(
    DEPOSIT_LINES,
    "f[-1] = 'no'",
    [
        "[n[1]]",
        _one_hot_sql(
            1,
            "admin. blue-collar entrepreneur housemaid management retired self-employed services "
            "student technician unemployed unknown",
        ),
        _one_hot_sql(2, "divorced married single unknown"),
        _one_hot_sql(
            3,
            "basic.4y basic.6y basic.9y high.school illiterate professional.course "
            "university.degree unknown",
        ),
        _one_hot_sql(4, "no yes unknown"),
        "[n[6]]",
        _one_hot_sql(6, "no yes unknown"),
        _one_hot_sql(7, "no yes unknown"),
        _one_hot_sql(8, "cellular telephone"),
        "[n[10]]",
        _one_hot_sql(10, "jan feb mar apr may jun jul aug sep oct nov dec"),
        "n[12:15]",
        _one_hot_sql(15, "failure nonexistent success"),
        "list_resize(n[17:-2], 7, 0)",
    ],
)
MARKET_EXAMPLES = _examples_sql(MARKET_LINES, "contains(f[10], 'Up')", ["n[2:8]"])
HOUSING_EXAMPLES = _examples_sql(HOUSING_LINES, "n[15]", ["n[2:14]"])
AUTO_EXAMPLES = _examples_sql(AUTO_LINES, "n[1]", ["n[2:8]"])


def union_all_sql(*subqueries: str) -> str:
    """Combine parenthesised subqueries with ``UNION ALL``."""
    return (
        "("
        + " UNION ALL ".join(f"SELECT * FROM {subquery}" for subquery in subqueries)
        + ")"
    )


def deduplicate_sql(examples_sql: str) -> str:
    """Build SQL to deduplicate examples, keeping the lowest ``line_id`` and counting ``copies``."""
    return f"""(
    SELECT min(line_id) AS line_id, label, features, count(*) AS copies
    FROM {examples_sql} GROUP BY label, features)"""


def explode_features_sql(examples_sql: str) -> str:
    """Build SQL to explode each example into one row per ``feature``, with its value ``x``."""
    return f"""(
    SELECT *, (generate_subscripts(features, 1) - 1)::INT AS feature, unnest(features) AS x
    FROM {examples_sql})"""


_NUMERIC_EXAMPLES = union_all_sql(MARKET_EXAMPLES, HOUSING_EXAMPLES, AUTO_EXAMPLES)

REJECTED_LINES = f"""
SELECT feed, line_id, line, len(f)::INT AS field_count, reason
FROM {union_all_sql(CREDIT_LINES, DEPOSIT_LINES, MARKET_LINES, HOUSING_LINES, AUTO_LINES, MOVIE_LINES)}
WHERE reason IS NOT NULL"""

LINES_WITHOUT_HEADERS = """
SELECT 'deposit' AS feed, * FROM deposit_lines WHERE line > (SELECT min(line) FROM deposit_lines)
UNION ALL SELECT 'market', * FROM market_lines WHERE line > (SELECT min(line) FROM market_lines)
UNION ALL SELECT 'housing', * FROM housing_lines WHERE line < (SELECT max(line) FROM housing_lines)
UNION ALL SELECT 'auto', * FROM auto_lines WHERE line < (SELECT max(line) FROM auto_lines)"""

NUMERIC_EXAMPLES = f"SELECT * FROM {_NUMERIC_EXAMPLES}"

COLUMN_STATISTICS = f"""
SELECT feed, feature, count(*) AS examples, avg(x) AS mean, coalesce(var_samp(x), 0) AS variance,
    count(*) FILTER (x <> 0) AS nonzeros, sum(abs(x)) AS l1_norm, sqrt(sum(x * x)) AS l2_norm
FROM {explode_features_sql(_NUMERIC_EXAMPLES)} GROUP BY feed, feature"""

FEATURE_MATRIX_SHAPES = f"""
SELECT feed, count(*) AS row_count, max(len(features))::INT AS column_count
FROM {union_all_sql(CREDIT_EXAMPLES, DEPOSIT_EXAMPLES, _NUMERIC_EXAMPLES)} GROUP BY feed"""
