"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.embeddings`."""

VECTORS = """
SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"""

_CELLS_CTE = f"""
WITH cells AS MATERIALIZED (
    SELECT vec_id, label, unnest(range(64))::INT AS k, unnest(v) AS x FROM ({VECTORS}))"""

GRAM_MATRIX = f"""{_CELLS_CTE}
SELECT a.k AS i, b.k AS j, sum(a.x * b.x) AS val
FROM cells a JOIN cells b ON a.vec_id = b.vec_id AND a.k <= b.k GROUP BY ALL"""

CLUSTERING_COSTS = f"""{_CELLS_CTE},
centres AS (
    SELECT label, k, avg(x) AS mean, count(*) AS members
    FROM cells WHERE label IS NOT NULL GROUP BY ALL),
nearest AS (
    SELECT vec_id, centres.label, sum((x - mean) ** 2 ORDER BY k) AS distance
    FROM cells JOIN centres USING (k) GROUP BY vec_id, centres.label
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, centres.label) = 1)
SELECT label, members, count(vec_id) AS assigned, coalesce(sum(distance), 0) AS cost,
    (SELECT sum(distance) FROM nearest) AS total_cost
FROM centres LEFT JOIN nearest USING (label) WHERE k = 0 GROUP BY label, members"""
