"""Queries over a month of flight data and the airport graph derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal
from tablelearn.operators.sampling import sample_fractions, sample_rows
from tablelearn.operators.vocabulary import build_vocabulary, encode_slots
from tablelearn.plans import flight_graph
from tablelearn.plans.flight_graph import EDGE_COLUMNS, LONG_DISTANCE, FlightGraph
from tablelearn.runtime.frames import aggregate_by
from tablelearn.sources.tables import read_table
from tablelearn.storage.files import relative_path_sql

# Report defaults: the route, the source airport for fares and the preview sampling fraction.
HOME_CODE, AWAY_CODE = "BOS", "LAX"
MAIN_HUB_ID = 10397
PREVIEW_FRACTION = 5e-5

CATEGORY_COLUMNS = ("carrier", "tail_num", "origin_code", "dest_code")


def flight_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge with its origin code, destination code and fare."""
    return _read_graph(spark, folder).triplets()


def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airport with its code, in-degree, out-degree and total degree."""
    return _read_graph(spark, folder).airports().drop("outgoing_distance")


def top_degree_airports(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Return the top airports by in-degree, out-degree and total degree."""
    return flight_graph.get_top_airports_by_degree(
        _read_graph(spark, folder).airports(), count
    )


def outgoing_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Sum outgoing edge distance per airport code, flagging the largest total."""
    return flight_graph.sum_distance_by_code(_read_graph(spark, folder).airports())


def route_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's flight count, long, on-time and delayed edge counts, and max delay."""
    return _read_graph(spark, folder).routes()


def flight_edge_totals(
    spark: SparkSession,
    folder: str,
    from_code: str = HOME_CODE,
    to_code: str = AWAY_CODE,
) -> DataFrame:
    """Return one row counting all, long, on-time and delayed edges, and those on the given route."""
    return _read_graph(spark, folder).edge_totals(from_code, to_code)


def airport_code_lookup(
    spark: SparkSession, folder: str, code: str = HOME_CODE
) -> DataFrame:
    """Count flights per airport id for the given origin code."""
    departures = read_table(spark, folder, "flights").where(
        f"origin_code = {string_literal(code)}"
    )
    return aggregate_by(departures, ["origin_code", "origin_id"], flights="count(1)")


def longest_edges_from(
    spark: SparkSession,
    folder: str,
    code: str = HOME_CODE,
    farther_than: int = LONG_DISTANCE,
    count: int = 5,
) -> DataFrame:
    """Return the longest edges with origin ``code`` and distance above ``farther_than``."""
    top_edges = (
        _read_graph(spark, folder).leaving(code, farther_than).longest_edges(count)
    )
    return top_edges.select(
        "place", "origin_id", "dest_id", "to_code", "dist", "arrival_delay"
    )


def top_edges_report(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the longest edges in the graph, each with a text description."""
    return flight_graph.described(_read_graph(spark, folder).longest_edges(count))


def cheapest_fares(
    spark: SparkSession, folder: str, source_id: int = MAIN_HUB_ID
) -> DataFrame:
    """Compute the minimum total fare from one airport to every other, over any number of legs."""
    return _read_graph(spark, folder).cheapest_fares(source_id)


def flight_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each flight's carrier, tail number and airport codes as one-hot vocabulary indices."""
    flights = read_table(spark, folder, "flights").select(*CATEGORY_COLUMNS)
    fields = dict(enumerate(CATEGORY_COLUMNS))
    return encode_slots(flights, fields, build_vocabulary(flights, fields))


def flight_sample_fraction(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a preview sample and a 1% sample of the flights.

    Flights have no primary key, so rows are identified by table-relative file path and row index.
    Duplicate rows are sampled independently.
    """
    key_columns = ["file", "row_index"]
    path_expr = relative_path_sql(spark, folder)
    flights = read_table(spark, folder, "flights")
    flights = flights.selectExpr("*", f"{path_expr} AS file", "_metadata.row_index")
    return sample_fractions(flights, key_columns, [PREVIEW_FRACTION, 0.01], seed).drop(
        *key_columns
    )


def edge_sample_n(
    spark: SparkSession, folder: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Sample exactly ``count`` edges uniformly without replacement."""
    edges = flight_graph.build_edges(read_table(spark, folder, "flights"))
    return sample_rows(edges.select(*EDGE_COLUMNS), count, seed)


def _read_graph(spark: SparkSession, folder: str) -> FlightGraph:
    return FlightGraph.of(read_table(spark, folder, "flights"))
