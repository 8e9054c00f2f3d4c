"""Build and query the airport graph derived from a flights table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablelearn.functions.text import string_literal
from tablelearn.operators import graph
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.rows import get_top_rows
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import pin_measuring

# Flights are deduplicated into edges on these columns. Flights with a null in any are excluded.
EDGE_COLUMNS = ("origin_id", "dest_id", "dist", "arrival_delay")
IS_VALID_EDGE = " AND ".join(f"{column} IS NOT NULL" for column in EDGE_COLUMNS)

# An edge costs a base fare plus one unit per 20 miles. Edges over 1000 miles count as long.
FARE = "(50 + dist / 20)"
LONG_DISTANCE = 1000
RANK_TOLERANCE = 0.1

_EDGE_COUNTS = {
    "edges": "count(1)",
    "long_edges": f"count_if(dist > {LONG_DISTANCE})",
    "on_time_edges": "count_if(arrival_delay <= 0)",
    "delayed_edges": "count_if(arrival_delay >= 0)",
    "zero_delay_edges": "count_if(arrival_delay = 0)",
}


def build_edges(flights: DataFrame) -> DataFrame:
    """Deduplicate valid flights into edges, each with a ``flights`` count."""
    return aggregate_by(flights.where(IS_VALID_EDGE), EDGE_COLUMNS, flights="count(1)")


def get_airport_codes(flights: DataFrame) -> DataFrame:
    """Return ``(airport_id, code)`` with the minimum origin code for each origin id."""
    origins = flights.selectExpr(
        "origin_id AS airport_id", "origin_code AS code"
    ).dropna()
    # Spark uses a sort aggregate for min() on strings, so deduplicate with a hash aggregate first.
    # The count prevents the optimiser from collapsing the two aggregations.
    distinct_codes = aggregate_by(
        origins, ["airport_id", "code"], flights="count(1)"
    ).where("flights > 0")
    return aggregate_by(distinct_codes, ["airport_id"], code="min(code)")


def compute_airport_totals(edges: DataFrame) -> DataFrame:
    """Compute each airport's degrees and total outgoing edge distance."""
    totals = graph.compute_degrees(
        _to_graph_edges(edges), outgoing_distance="sum(if(leaves, dist, 0))"
    )
    return totals.withColumnRenamed("id", "airport_id")


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("origin_id AS src", "dest_id AS dst", "dist")


@dataclass(frozen=True)
class FlightGraph:
    """A directed multigraph of airports, with vertices derived from the edge endpoints.

    Destination-only airports have no code. ``traffic`` is used to detect hubs (skewed join keys)
    and can be any DataFrame with ``origin_id`` and ``dest_id`` that is cheap to scan.
    """

    edges: DataFrame
    codes: LookupTable
    traffic: DataFrame

    @classmethod
    def of(cls, flights: DataFrame, edge_per_flight: bool = False) -> FlightGraph:
        """Build the graph, computing airport codes eagerly and edges lazily.

        With ``edge_per_flight``, duplicates are kept as parallel edges, so degrees count flights.
        """
        if edge_per_flight:
            edges = flights.where(IS_VALID_EDGE).selectExpr(
                *EDGE_COLUMNS, "1L AS flights"
            )
        else:
            edges = build_edges(flights)
        return cls(edges, LookupTable.of(get_airport_codes(flights)), flights)

    def triplets(self) -> DataFrame:
        """Return each edge with its origin code, destination code and fare."""
        enriched_df = self._with_end_codes(self.edges.select(*EDGE_COLUMNS))
        return enriched_df.selectExpr(
            *EDGE_COLUMNS, "from_code", "to_code", f"{FARE} AS fare"
        )

    def airports(self) -> DataFrame:
        """Return each airport with its code, degrees and total outgoing edge distance."""
        return self._named(compute_airport_totals(self.edges))

    def routes(self) -> DataFrame:
        """Aggregate by origin and destination. A delay of 0 counts as both on time and delayed."""
        aggs = {
            "flights": "sum(flights)",
            **_EDGE_COUNTS,
            "max_delay": "max(arrival_delay)",
        }
        routes = aggregate_by(self.edges, ["origin_id", "dest_id"], **aggs)
        enriched_df = self._with_end_codes(routes)
        return enriched_df.select("origin_id", "dest_id", "from_code", "to_code", *aggs)

    def edge_totals(self, from_code: str, to_code: str) -> DataFrame:
        """Return one row with the overall edge counts and the edge count for the given route."""
        route_filter = f"from_code = {string_literal(from_code)} AND to_code = {string_literal(to_code)}"
        aggs = {column: f"coalesce(sum({column}), 0)" for column in _EDGE_COUNTS}
        route_edges_expr = f"coalesce(sum(edges) FILTER (WHERE {route_filter}), 0)"
        return aggregate_by(self.routes(), [], **aggs, route_edges=route_edges_expr)

    def longest_edges(self, count: int) -> DataFrame:
        """Return the longest edges with rank (``place``) and codes; ties go to the longer delay."""
        edges = self.edges.select(*EDGE_COLUMNS)
        top_edges = get_top_rows(
            edges, count, ["dist", "arrival_delay"], ["origin_id", "dest_id"]
        )
        enriched_df = self._with_end_codes(top_edges, has_hubs=False)
        return enriched_df.select("place", *EDGE_COLUMNS, "from_code", "to_code")

    def leaving(self, code: str, farther_than: int) -> FlightGraph:
        """Return the subgraph of edges with origin ``code`` and distance above ``farther_than``."""
        origins = self.codes.where(f"code = {string_literal(code)}").select(
            "airport_id AS origin_id"
        )
        long_edges = self.edges.where(f"dist > {int(farther_than)}")
        return replace(
            self,
            edges=origins.attach(long_edges, ["origin_id"], "left_semi", self.traffic),
        )

    def pagerank(self, tolerance: float = RANK_TOLERANCE) -> DataFrame:
        """Compute unnormalised PageRank as ``(airport_id, code, pagerank)``."""
        return self._named(
            graph.pagerank(_to_graph_edges(self.edges), tolerance).select(
                "id", "pagerank"
            )
        )

    def cheapest_fares(self, source_id: int, max_legs: int | None = None) -> DataFrame:
        """Return minimum fares from a source as ``(airport_id, code, fare)``; inf if unreachable."""
        fare_expr = f"if(dist >= 0, {FARE}, NULL)"
        paths = graph.compute_shortest_paths(
            _to_graph_edges(self.edges), fare_expr, source_id, max_legs
        )
        return self._named(paths.withColumnRenamed("cost", "fare"))

    def _named(self, vertices: DataFrame) -> DataFrame:
        airports = vertices.withColumnRenamed("id", "airport_id")
        enriched_df = self.codes.join(airports, ["airport_id"])
        return enriched_df.select(
            "airport_id", "code", *airports.drop("airport_id").columns
        )

    def _with_end_codes(self, df: DataFrame, has_hubs: bool = True) -> DataFrame:
        for join_key, code_column in (
            ("origin_id", "from_code"),
            ("dest_id", "to_code"),
        ):
            codes = self.codes.select(
                f"airport_id AS {join_key}", f"code AS {code_column}"
            )
            if has_hubs:
                df = codes.attach(df, [join_key], keys_like=self.traffic)
            else:
                df = codes.join(df, [join_key])
        return df


def described(longest_edges: DataFrame) -> DataFrame:
    """Replace the codes of ranked edges with a ``sentence``; missing codes render as "null"."""
    template = string_literal("There were (%d,%d) flights from %s to %s.")
    sentence_expr = f"format_string({template}, dist, arrival_delay, from_code, to_code) AS sentence"
    return longest_edges.selectExpr("place", *EDGE_COLUMNS, sentence_expr)


def sum_distance_by_code(airports: DataFrame) -> DataFrame:
    """Sum outgoing edges and distance per airport code, flagging the largest total distance."""
    origins = airports.where("code IS NOT NULL AND out_degree > 0")
    totals, busiest = pin_measuring(
        aggregate_by(
            origins,
            ["code"],
            edges="sum(out_degree)",
            total_distance="sum(outgoing_distance)",
        ),
        code="min_by(code, struct(-total_distance, code))",
    )
    return totals.withColumn("is_busiest", totals.code == busiest["code"])


def get_top_airports_by_degree(airports: DataFrame, count: int) -> DataFrame:
    """Return the top airports by ``in``, ``out`` and ``total`` degree; ties go to the lower id."""
    degree_map = "map('in', in_degree, 'out', out_degree, 'total', degree)"
    # Spark pushes the rank limit down into each task, before the shuffle.
    rank_expr = (
        "row_number() OVER (PARTITION BY direction ORDER BY degree DESC, airport_id)"
    )
    return (
        airports.selectExpr(
            "airport_id", "code", f"explode({degree_map}) AS (direction, degree)"
        )
        .selectExpr(
            "direction", f"{rank_expr} AS place", "airport_id", "code", "degree"
        )
        .where(f"place <= {count}")
    )


def get_top_airports_by_pagerank(ranks: DataFrame, count: int) -> DataFrame:
    """Return the top airports by PageRank with their rank (``place``), excluding null codes."""
    # Round so that equal scores tie regardless of floating-point summation order.
    rounded_df = ranks.where("code IS NOT NULL").selectExpr(
        "*", "round(pagerank, 9) AS level"
    )
    return get_top_rows(rounded_df, count, ["level"], ["airport_id"]).drop("level")
