"""Jobs for a month of flight data: CSV ingestion, airport ranking and the network report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal
from tablelearn.operators.sampling import sample_rows
from tablelearn.plans import flight_graph
from tablelearn.plans.flight_graph import (
    EDGE_COLUMNS,
    IS_VALID_EDGE,
    LONG_DISTANCE,
    FlightGraph,
)
from tablelearn.plans.flights import AWAY_CODE, HOME_CODE, PREVIEW_FRACTION
from tablelearn.runtime.frames import create_local_df, union_by_name, aggregate_by
from tablelearn.runtime.scratch import observe_metrics, new_scratch_path
from tablelearn.runtime.threads import run_concurrently
from tablelearn.sources.flight_csv import (
    read_flight_csv,
    validate_flight_schema,
    build_schema_report,
    build_type_inference_aggs,
)
from tablelearn.sources.tables import FLIGHT_FIELDS, read_table
from tablelearn.storage.runs import Run, job_run

_SUMMARY_FIELDS = {
    "airports": "bigint",
    "edges": "bigint",
    "long_edges": "bigint",
    "bos_lax_edges": "bigint",
    "on_time_edges": "bigint",
    "delayed_edges": "bigint",
    "max_delay": "int",
    "bos_ids": "array<bigint>",
    "busiest_code": "string",
    "max_degree_id": "bigint",
    "top_in_ids": "array<bigint>",
    "top_out_ids": "array<bigint>",
    "top_rank_codes": "array<string>",
}
_SUMMARY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SUMMARY_FIELDS.items()
)


def run_flight_ingest(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest a batch of CSV files and return each record's fields and ``status``.

    A single pass writes accepted rows to ``flights/status=accepted``. All other records go to
    ``flights/status=quarantined`` with their ``reason``, ``path`` and raw ``record``. The same pass
    infers the types reported in ``schema.json``. See :func:`read_flight_csv` for ``aliases``.
    """
    records, observation = observe_metrics(
        read_flight_csv(spark, csv_folder, aliases), build_type_inference_aggs()
    )
    classified_df = records.selectExpr(
        *FLIGHT_FIELDS,
        "nullif(status, 'accepted') AS reason",
        *(
            f"if(status = 'accepted', NULL, {name}) AS {name}"
            for name in ("path", "record")
        ),
        "if(status = 'accepted', status, 'quarantined') AS status",
    )
    with job_run(spark, output) as run:
        written_df = run.write("flights", classified_df, partition_by="status")
        run.report("schema", **build_schema_report(observation.get))
    return written_df.selectExpr(*FLIGHT_FIELDS, "coalesce(reason, status) AS status")


def run_flight_network_on_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    seed: int = 0,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest CSVs into ``<output>/ingest`` and run the network report on well-formed records."""
    records = run_flight_ingest(spark, csv_folder, f"{output}/ingest", aliases)
    well_formed_df = records.where("status IN ('accepted', 'incomplete')").drop(
        "status"
    )
    return run_flight_network(well_formed_df, output, seed)


def run_flight_network(flights: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Build the airport graph, write the network report and return the one-row ``summary``.

    Also writes ``edges``, ``airports``, ``ranks``, ``quarantine`` (rows that are not valid edges),
    flight and edge samples, and the longest edges overall and from Boston.
    """
    validate_flight_schema(flights)
    spark = flights.sparkSession
    with job_run(spark, output) as run:
        run.write_soon("flight_sample", lambda: flights.sample(PREVIEW_FRACTION, seed))
        network, edges, quarantine = run_concurrently(
            spark,
            lambda: FlightGraph.of(flights),
            lambda: run.write("edges", flight_graph.build_edges(flights)),
            lambda: run.write("quarantine", flights.where(f"NOT ({IS_VALID_EDGE})")),
        )
        # Downstream steps read the written edges instead of rescanning the flights.
        network = replace(network, edges=edges, traffic=edges)
        home_subgraph = network.leaving(HOME_CODE, LONG_DISTANCE)
        run.write_soon(
            "edge_sample", lambda: sample_rows(edges.select(*EDGE_COLUMNS), 5, seed)
        )
        run.write_soon(
            "longest_edges", lambda: flight_graph.described(network.longest_edges(10))
        )
        run.write_soon("longest_from_home", lambda: home_subgraph.longest_edges(5))

        delays = union_by_name(df.select("arrival_delay") for df in (edges, quarantine))
        (_, top_codes), metrics, edge_totals, (max_delay,) = run_concurrently(
            spark,
            lambda: _publish_ranks(run, network),
            lambda: _summarise_airports(run.write("airports", network.airports())),
            lambda: network.edge_totals(HOME_CODE, AWAY_CODE).first(),
            lambda: delays.selectExpr("max(arrival_delay)").first(),
        )
        metrics.update(
            edge_totals.asDict(),
            bos_lax_edges=edge_totals.route_edges,
            max_delay=max_delay,
            top_rank_codes=top_codes,
        )
        summary = [metrics[name] for name in _SUMMARY_FIELDS]
        return run.write("summary", create_local_df(spark, [summary], _SUMMARY_SCHEMA))


def run_airport_ranking(flights: DataFrame, output: str) -> DataFrame:
    """Write and return ``ranks``; report the top five airports with a code in ``top_ranks.json``."""
    with job_run(flights.sparkSession, output) as run:
        ranks, _ = _publish_ranks(run, FlightGraph.of(flights))
        return ranks


def flight_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of counts, delay metrics and top airports by distance, degree and PageRank."""
    flights = read_table(spark, folder, "flights")
    return run_flight_network(flights, new_scratch_path(spark, "network"))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's unnormalised PageRank with a convergence tolerance of 0.1."""
    return run_airport_ranking(
        read_table(spark, folder, "flights"), new_scratch_path(spark, "ranks")
    )


def _publish_ranks(run: Run, network: FlightGraph) -> tuple[DataFrame, list[str]]:
    """Write the PageRank scores and return them with the top five airport codes."""
    ranks = run.write("ranks", network.pagerank())
    top_airports = sorted(flight_graph.get_top_airports_by_pagerank(ranks, 5).collect())
    run.report("top_ranks", airports=[airport.asDict() for airport in top_airports])
    return ranks, [airport.code for airport in top_airports]


def _summarise_airports(airports: DataFrame) -> dict[str, object]:
    home_ids_expr = f"sort_array(collect_list(airport_id) FILTER (WHERE code = {string_literal(HOME_CODE)}))"
    totals = aggregate_by(
        airports, [], airports="count(1)", bos_ids=home_ids_expr
    ).first()
    busiest = flight_graph.sum_distance_by_code(airports).where("is_busiest").first()
    top_ids: dict[str, list[int]] = {"in": [], "out": [], "total": []}
    for row in sorted(flight_graph.get_top_airports_by_degree(airports, 3).collect()):
        top_ids[row.direction].append(row.airport_id)
    return totals.asDict() | {
        "busiest_code": busiest.code if busiest else None,
        "max_degree_id": next(iter(top_ids["total"]), None),
        "top_in_ids": top_ids["in"],
        "top_out_ids": top_ids["out"],
    }
