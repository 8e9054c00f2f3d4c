"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.market`."""

from tablelearn.plans.feeds_sql import MARKET_EXAMPLES

VOLUME_SERIES = f"""
SELECT (place * 1000 // days)::INT AS bucket, min(place) AS first_position, count(*) AS points,
    min(volume) AS min_volume, avg(volume) AS mean_volume, max(volume) AS max_volume
FROM (SELECT features[7] AS volume, row_number() OVER (ORDER BY line_id) - 1 AS place,
          count(*) OVER () AS days
      FROM {MARKET_EXAMPLES})
GROUP BY bucket"""
