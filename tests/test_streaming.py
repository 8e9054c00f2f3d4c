"""Test that streaming results match batch results, even after a crash between write and commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablelearn.plans import feeds, saved_models
from tablelearn.plans.datasets import CREDIT
from tablelearn.plans.flight_graph import FlightGraph
from tablelearn.sources.tables import read_table
from tablelearn.streaming.classifier_metrics import (
    compute_daily_metrics,
    read_daily_metrics,
    start_daily_metrics,
)
from tablelearn.streaming.credit_scoring import (
    read_credit_quarantine,
    read_credit_scores,
    start_credit_scoring,
)
from tablelearn.streaming.flight_graph import (
    read_airports,
    read_edges,
    start_flight_graph,
)
from tablelearn.streaming.market_statistics import (
    read_market_statistics,
    start_market_statistics,
)
from tablelearn.streaming.runner import await_all, read_stream
from tests.support import assert_same_rows


@pytest.fixture
def replay(spark, odd_tables, tmp_path):
    """Stream a table in two runs, replaying the first run's last micro-batch on restart."""

    def run_with_replay(table_name, start_queries):
        input_dir = f"{tmp_path}/inbox"
        output_dir = f"{tmp_path}/output"
        for split_df in read_table(spark, odd_tables, table_name).randomSplit(
            [1.0, 1.0], seed=1
        ):
            # Delete the commit log entry to simulate a crash after the job wrote its tables.
            for commit_file in Path(output_dir).glob("checkpoint/**/commits/*0*"):
                commit_file.unlink()
            split_df.write.mode("append").parquet(input_dir)
            await_all(
                start_queries(read_stream(spark, input_dir, table_name), output_dir)
            )
        return output_dir

    return run_with_replay


def assert_same_table(streamed_df, batch_df):
    assert_same_rows(
        streamed_df.collect(), batch_df.select(*streamed_df.columns).collect()
    )


def test_flight_graph(spark, odd_tables, replay):
    output_dir = replay("flights", lambda df, path: [start_flight_graph(df, path)])
    graph = FlightGraph.of(read_table(spark, odd_tables, "flights"))
    assert_same_table(read_airports(spark, output_dir), graph.airports())
    assert_same_table(read_edges(spark, output_dir), graph.edges)


def test_flight_graph_writes_incrementally_across_batches_and_restart(
    spark, odd_tables, tmp_path
):
    flights = pq.read_table(f"{odd_tables}/flights.parquet")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for parts in (range(25), range(25, 40)):
        for part in parts:
            pq.write_table(flights[part::40], input_dir / f"{part}.parquet")
        stream_df = read_stream(spark, str(input_dir), "flights", files_per_batch=1)
        await_all([start_flight_graph(stream_df, str(output_dir), state_partitions=1)])

    graph = FlightGraph.of(read_table(spark, odd_tables, "flights"))
    assert_same_table(read_airports(spark, str(output_dir)), graph.airports())
    versions = [
        pq.read_table(version_dir) for version_dir in (output_dir / "edges").glob("0*")
    ]
    edges_written = sum(
        len(version) - version["dest_id"].null_count for version in versions
    )
    assert (len(versions), edges_written) == (40, graph.edges.count())


def test_credit_scoring(spark, odd_tables, replay):
    models_df = read_table(spark, odd_tables, "saved_models")
    output_dir = replay(
        "credit_lines", lambda df, path: start_credit_scoring(df, models_df, path)
    )
    scores_df = saved_models.classifier_batch_scoring(spark, odd_tables).where(
        "model_id = 1"
    )
    assert_same_table(read_credit_scores(spark, output_dir), scores_df)
    quarantine_df = CREDIT.feed.quarantined(CREDIT.lines(spark, odd_tables))
    assert_same_table(read_credit_quarantine(spark, output_dir), quarantine_df)


def test_credit_scoring_without_usable_model(spark, odd_tables, replay):
    models_df = read_table(spark, odd_tables, "saved_models").where("model_id < 1")
    output_dir = replay(
        "credit_lines", lambda df, path: start_credit_scoring(df, models_df, path)
    )
    assert read_credit_scores(spark, output_dir).isEmpty()


def test_daily_metrics(spark, odd_tables, replay):
    output_dir = replay(
        "class_scores", lambda df, path: [start_daily_metrics(df, path)]
    )
    scores_df = read_table(spark, odd_tables, "class_scores")
    assert_same_table(
        read_daily_metrics(spark, output_dir), compute_daily_metrics(scores_df)
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_market_statistics(spark, odd_tables, replay):
    output_dir = replay(
        "market_lines", lambda df, path: [start_market_statistics(df, path)]
    )
    statistics_df = feeds.column_statistics(spark, odd_tables).where("feed = 'market'")
    assert_same_table(read_market_statistics(spark, output_dir), statistics_df)
