"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.housing`."""

from tablelearn.plans.feeds_sql import HOUSING_EXAMPLES, explode_features_sql
from tablelearn.plans.saved_models_sql import VALID_MODELS

SPEARMAN_CORRELATIONS = f"""
WITH ranks AS MATERIALIZED (
    SELECT line_id, feature, rank() OVER (PARTITION BY feature ORDER BY x)
        + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
    FROM {explode_features_sql(HOUSING_EXAMPLES)})
SELECT a.feature AS i, b.feature AS j,
    CASE WHEN a.feature = b.feature THEN 1
        WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM ranks a JOIN ranks b USING (line_id) GROUP BY a.feature, b.feature HAVING count(*) >= 2"""

REGRESSION_LINES = f"""
WITH points AS (
    SELECT features[13] AS x, label, max(features[13]) OVER () AS top FROM {HOUSING_EXAMPLES}),
buckets AS (
    SELECT least(greatest(floor(64 * x / top), 0), 63)::INT AS bucket, top, count(*) AS points,
        avg(label) AS mean_label
    FROM points WHERE top > 0 GROUP BY ALL)
SELECT model_id, bucket, (bucket + 0.5) * top / 64 AS x_mid, points, mean_label,
    coalesce(intercept, 0) + weights[13] * x_mid AS line_value
FROM {VALID_MODELS}, buckets WHERE feed = 'housing' AND kind = 'linear'"""
