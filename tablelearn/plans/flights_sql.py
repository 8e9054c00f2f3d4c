"""DuckDB reference queries for the exact results of the flight queries and jobs."""

GRAPH_CTE = """
WITH RECURSIVE edges AS (
    SELECT origin_id, dest_id, dist, arrival_delay, count(*) AS flights FROM flights
    WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND dist IS NOT NULL
        AND arrival_delay IS NOT NULL
    GROUP BY ALL),
codes AS (SELECT origin_id AS airport_id, min(origin_code) AS code FROM flights GROUP BY ALL),
triplets AS (
    SELECT edges.*, a.code AS from_code, b.code AS to_code
    FROM edges LEFT JOIN codes a ON a.airport_id = origin_id
        LEFT JOIN codes b ON b.airport_id = dest_id),
airports AS (
    SELECT airport_id, code, coalesce(ins, 0) AS in_degree, coalesce(outs, 0) AS out_degree,
        coalesce(miles, 0)::BIGINT AS outgoing_distance
    FROM (SELECT dest_id AS airport_id, count(*) AS ins FROM edges GROUP BY ALL)
        FULL JOIN (SELECT origin_id AS airport_id, count(*) AS outs, sum(dist) AS miles
                   FROM edges GROUP BY ALL) USING (airport_id)
        LEFT JOIN codes USING (airport_id))"""

_RANKS_CTE = f"""{GRAPH_CTE},
increments (airport_id, amount) AS (
    SELECT airport_id, 0.15::DOUBLE FROM airports
    UNION ALL
    SELECT dest_id, 0.85 * sum(amount / out_degree)
    FROM increments JOIN airports USING (airport_id) JOIN edges ON origin_id = airport_id
    WHERE amount > 0.1 + 1e-9 GROUP BY dest_id),
ranks AS (
    SELECT airport_id, code, sum(amount) AS pagerank
    FROM increments JOIN airports USING (airport_id) GROUP BY ALL)"""

_EDGE_RANK = "(row_number() OVER (ORDER BY dist DESC, arrival_delay DESC, origin_id, dest_id))::INT"

_EDGE_TOTALS = """
SELECT count(*) AS edges, count(*) FILTER (dist > 1000) AS long_edges,
    count(*) FILTER (arrival_delay <= 0) AS on_time_edges,
    count(*) FILTER (arrival_delay >= 0) AS delayed_edges,
    count(*) FILTER (arrival_delay = 0) AS zero_delay_edges,
    count(*) FILTER (from_code = 'BOS' AND to_code = 'LAX') AS route_edges
FROM triplets"""

TRIPLETS = (
    f"{GRAPH_CTE} SELECT * EXCLUDE (flights), 50 + dist / 20 AS fare FROM triplets"
)

DEGREES = f"""{GRAPH_CTE}
SELECT airport_id, code, in_degree, out_degree, in_degree + out_degree AS degree FROM airports"""

TOP_DEGREE_AIRPORTS = f"""{GRAPH_CTE}
SELECT direction,
    (row_number() OVER (PARTITION BY direction ORDER BY degree DESC, airport_id))::INT AS place,
    airport_id, code, degree
FROM (SELECT airport_id, code, unnest(['in', 'out', 'total']) AS direction,
          unnest([in_degree, out_degree, in_degree + out_degree]) AS degree
      FROM airports)
QUALIFY place <= 3"""

DISTANCE_BY_CODE = f"""{GRAPH_CTE}
SELECT from_code AS code, count(*) AS edges, sum(dist)::BIGINT AS total_distance,
    row_number() OVER (ORDER BY sum(dist) DESC, from_code) = 1 AS is_busiest
FROM triplets WHERE from_code IS NOT NULL GROUP BY from_code"""

ROUTES = f"""{GRAPH_CTE}
SELECT origin_id, dest_id, from_code, to_code, sum(flights)::BIGINT AS flights, count(*) AS edges,
    count(*) FILTER (dist > 1000) AS long_edges,
    count(*) FILTER (arrival_delay <= 0) AS on_time_edges,
    count(*) FILTER (arrival_delay >= 0) AS delayed_edges,
    count(*) FILTER (arrival_delay = 0) AS zero_delay_edges, max(arrival_delay) AS max_delay
FROM triplets GROUP BY ALL"""

EDGE_TOTALS = GRAPH_CTE + _EDGE_TOTALS

BOSTON_IDS = """
SELECT origin_code, origin_id, count(*) AS flights FROM flights WHERE origin_code = 'BOS'
GROUP BY ALL"""

LONGEST_FROM_BOSTON = f"""{GRAPH_CTE}
SELECT {_EDGE_RANK} AS place, origin_id, dest_id, to_code, dist, arrival_delay
FROM triplets WHERE from_code = 'BOS' AND dist > 1000 QUALIFY place <= 5"""

LONGEST_EDGES = f"""{GRAPH_CTE}
SELECT {_EDGE_RANK} AS place, origin_id, dest_id, dist, arrival_delay,
    printf('There were (%d,%d) flights from %s to %s.', dist, arrival_delay,
        coalesce(from_code, 'null'), coalesce(to_code, 'null')) AS sentence
FROM triplets QUALIFY place <= 10"""

CHEAPEST_FARES = f"""{GRAPH_CTE},
best (airport_id, fare) USING KEY (airport_id) AS (
    SELECT airport_id, 0::DOUBLE FROM airports WHERE airport_id = 10397
    UNION ALL
    SELECT dest_id, min(best.fare + (50 + dist / 20))
    FROM best JOIN edges ON origin_id = best.airport_id AND dist >= 0
        LEFT JOIN recurring.best known ON known.airport_id = dest_id
    WHERE best.fare + (50 + dist / 20) < coalesce(known.fare, 'infinity') GROUP BY dest_id)
SELECT airport_id, code, coalesce(fare, 'infinity') AS fare
FROM airports LEFT JOIN best USING (airport_id)"""

PAGERANKS = f"{_RANKS_CTE} SELECT * FROM ranks"

NETWORK_SUMMARY = f"""{_RANKS_CTE}
SELECT (SELECT count(*) FROM airports) AS airports, edges, long_edges,
    route_edges AS bos_lax_edges, on_time_edges, delayed_edges,
    (SELECT max(arrival_delay) FROM flights) AS max_delay,
    array(SELECT airport_id FROM airports WHERE code = 'BOS' ORDER BY airport_id) AS bos_ids,
    (SELECT from_code FROM triplets WHERE from_code IS NOT NULL
     GROUP BY from_code ORDER BY sum(dist) DESC, from_code LIMIT 1) AS busiest_code,
    (SELECT airport_id FROM airports ORDER BY in_degree + out_degree DESC, airport_id LIMIT 1)
        AS max_degree_id,
    array(SELECT airport_id FROM airports ORDER BY in_degree DESC, airport_id LIMIT 3)
        AS top_in_ids,
    array(SELECT airport_id FROM airports ORDER BY out_degree DESC, airport_id LIMIT 3)
        AS top_out_ids,
    array(SELECT code FROM ranks WHERE code IS NOT NULL
          ORDER BY round(pagerank, 9) DESC, airport_id LIMIT 5) AS top_rank_codes
FROM ({_EDGE_TOTALS})"""

VOCABULARY_SLOTS = """
WITH vocabulary AS (
    SELECT field, category, row_number() OVER (ORDER BY field, category) - 1 AS slot
    FROM (SELECT DISTINCT unnest(range(4)) AS field,
              unnest([carrier, tail_num, origin_code, dest_code]) AS category
          FROM flights)
    WHERE category IS NOT NULL)
SELECT carrier, tail_num, origin_code, dest_code,
    [s FOR s IN [c.slot, t.slot, o.slot, d.slot] IF s IS NOT NULL] AS slots,
    (SELECT count(*) FROM vocabulary) AS width
FROM flights
    LEFT JOIN vocabulary c ON c.field = 0 AND c.category = carrier
    LEFT JOIN vocabulary t ON t.field = 1 AND t.category = tail_num
    LEFT JOIN vocabulary o ON o.field = 2 AND o.category = origin_code
    LEFT JOIN vocabulary d ON d.field = 3 AND d.category = dest_code"""
