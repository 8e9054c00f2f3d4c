"""DuckDB reference queries for the results of :mod:`tablelearn.plans.deposit`."""

from tablelearn.plans.feeds_sql import DEPOSIT_EXAMPLES, DEPOSIT_LINES, deduplicate_sql

TYPED_CALLS = f"""
SELECT line_id, n[1] AS age, f[2] AS job, f[3] AS marital, f[4] AS education, f[5] AS in_default,
    n[6] AS balance, f[7] AS housing, f[8] AS loan, f[9] AS contact, n[10] AS contact_day,
    f[11] AS contact_month, n[12] AS duration, n[13] AS campaign, n[14] AS pdays,
    n[15] AS previous, f[16] AS poutcome, n[17] AS emp_var_rate, n[18] AS price_index,
    n[19] AS confidence_index, n[20] AS interest_rate, n[21] AS employed,
    f[-1] = 'yes' AS subscribed
FROM {DEPOSIT_LINES} WHERE reason IS NULL"""

DENSE_EXAMPLES = f"SELECT * FROM {deduplicate_sql(DEPOSIT_EXAMPLES)}"

CATEGORY_VOCABULARY = f"""
SELECT field, category, row_number() OVER (ORDER BY field, category) - 1 AS slot,
    count(*) AS occurrences
FROM (SELECT field, f[field + 1] AS category
      FROM (SELECT f, unnest([1, 2, 3, 4, 6, 7, 8, 10, 15]) AS field
            FROM {DEPOSIT_LINES} WHERE reason IS NULL))
GROUP BY field, category"""

PEARSON_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT line_id, unnest(range(64))::INT AS slot, unnest(features) AS x
    FROM {deduplicate_sql(DEPOSIT_EXAMPLES)})
SELECT a.slot AS i, b.slot AS j,
    CASE WHEN a.slot = b.slot THEN 1
        WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (line_id) GROUP BY a.slot, b.slot HAVING count(*) >= 2"""
