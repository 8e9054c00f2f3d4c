"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.credit`."""

from tablelearn.plans.feeds_sql import CREDIT_EXAMPLES, deduplicate_sql

SPARSE_EXAMPLES = f"""
SELECT line_id, label, [slot::INT FOR slot IN range(47) IF features[slot + 1] <> 0] AS slots,
    [x FOR x IN features IF x <> 0] AS vals, copies
FROM {deduplicate_sql(CREDIT_EXAMPLES)}"""
