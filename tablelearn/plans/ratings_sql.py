"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.ratings`."""

_CELLS_CTE = """
WITH cells AS (
    SELECT matrix, i, j, sum(val) AS val FROM matrix_entries WHERE isfinite(val)
    GROUP BY ALL HAVING sum(val) <> 0),
a AS (SELECT * FROM cells WHERE matrix = 'a'),
b AS (SELECT * FROM cells WHERE matrix = 'b')"""

ROW_VECTORS = f"""{_CELLS_CTE}
SELECT i, [coalesce(by_column[k], 0) FOR k IN range(16)] AS vals, nonzeros
FROM (SELECT i, map_from_entries(list((j, val))) AS by_column, count(*)::INT AS nonzeros
      FROM b WHERE j BETWEEN 0 AND 15 GROUP BY i)"""

MATRIX_PRODUCT = f"""{_CELLS_CTE}
SELECT i, j, 2 * coalesce(product.val, 0) + 0.5 * coalesce(c.val, 0) AS val
FROM (SELECT a.i, b.j, sum(a.val * b.val) AS val FROM a JOIN b ON a.j = b.i GROUP BY ALL) product
    FULL JOIN (SELECT * FROM cells WHERE matrix = 'c') c USING (i, j)"""

TRANSPOSED_PRODUCT = f"""{_CELLS_CTE}
SELECT a.j, coalesce(sum(a.val * x.val), 0) AS val
FROM a LEFT JOIN cells x ON x.matrix = 'x' AND x.j = 0 AND x.i = a.i GROUP BY a.j"""

COLUMN_COSINES = f"""{_CELLS_CTE},
normed AS (SELECT *, sqrt(sum(val * val) OVER (PARTITION BY j)) AS norm FROM a)
SELECT p.j AS col_a, q.j AS col_b, sum(p.val * q.val) / any_value(p.norm * q.norm) AS cosine
FROM normed p JOIN normed q ON p.i = q.i AND p.j < q.j GROUP BY p.j, q.j"""
