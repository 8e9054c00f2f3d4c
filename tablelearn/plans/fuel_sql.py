"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.fuel`."""

from tablelearn.plans.feeds_sql import AUTO_EXAMPLES

QUADRATIC_MONOMIALS = f"""
SELECT line_id, label,
    flatten([list_prepend(features[k], [x * features[k] FOR x IN features[1:k]])
             FOR k IN range(1, 8)]) AS monomials
FROM {AUTO_EXAMPLES}"""
