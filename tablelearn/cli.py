"""Run a job from a folder of input files to an output folder."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.plans import (
    credit,
    deployment,
    deposit,
    deposit_models,
    embeddings,
    flight_jobs,
    fuel,
    housing,
    market,
    movies,
    payments,
    ratings,
)
from tablelearn.runtime.session import build_session
from tablelearn.sources.tables import SCHEMAS
from tablelearn.sources.text_files import read_lines
from tablelearn.streaming.classifier_metrics import start_daily_metrics
from tablelearn.streaming.credit_scoring import start_credit_scoring
from tablelearn.streaming.flight_graph import start_flight_graph
from tablelearn.streaming.market_statistics import start_market_statistics
from tablelearn.streaming.runner import await_all, read_stream

# A job is called with the session, the input folder, the output folder and its options.
Job = Callable[..., object]

OPTIONS = {
    "seed": {"type": int, "default": 0, "help": "seed of all splits and samples"},
    "algorithm": {"choices": deposit_models.ALGORITHMS, "required": True},
    "strict": {"action": "store_true", "help": "fail on any bad line but a header"},
    "follow": {"action": "store_true", "help": "keep waiting for new files"},
    "models": {"required": True, "help": "Parquet table of saved models"},
    "model": {
        "required": True,
        "help": "folder of a model that a training job has saved",
    },
    "feed": {
        "choices": deployment.DATASETS,
        "help": "refuse a model of any other feed",
    },
    "aliases": {
        "type": json.loads,
        "help": 'further column names, as in {"miles": "dist"}',
    },
}


def _wrap_text_job(run_job: Callable[..., DataFrame]) -> Job:
    return lambda spark, folder, output, **options: run_job(
        read_lines(spark, folder), output, **options
    )


def _wrap_table_job(run_job: Callable[..., DataFrame]) -> Job:
    return lambda spark, path, output, **options: run_job(
        spark.read.parquet(path), output, **options
    )


def _wrap_stream_job(
    table_name: str, start_query: Callable[..., StreamingQuery]
) -> Job:
    def run_job(spark: SparkSession, inbox: str, output: str, follow: bool) -> None:
        await_all([start_query(read_stream(spark, inbox, table_name), output, follow)])

    return run_job


def _run_scoring_job(
    spark: SparkSession, folder: str, output: str, model: str, feed: str | None
) -> None:
    deployment.run_scoring(read_lines(spark, folder), output, model, feed)


def _run_credit_stream_job(
    spark: SparkSession, inbox: str, output: str, models: str, follow: bool
) -> None:
    models_df = spark.read.schema(SCHEMAS["saved_models"]).parquet(models)
    await_all(
        start_credit_scoring(
            read_stream(spark, inbox, "credit_lines"), models_df, output, follow
        )
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tablelearn", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_job(name: str, summary: str, job: Job, *options: str) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help="folder of input files")
        subparser.add_argument("output", help="folder for the results")
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(job=job)

    def add_text_job(
        name: str, summary: str, run_job: Callable[..., DataFrame], *options: str
    ) -> None:
        add_job(name, f"text files: {summary}", _wrap_text_job(run_job), *options)

    def add_csv_job(name: str, summary: str, job: Job, *options: str) -> None:
        add_job(name, f"CSV files: {summary}", job, "aliases", *options)

    def add_table_job(name: str, summary: str, run_job: Job, *options: str) -> None:
        add_job(name, f"a Parquet table: {summary}", _wrap_table_job(run_job), *options)

    def add_stream_job(name: str, summary: str, job: Job, *options: str) -> None:
        add_job(name, f"arriving Parquet files: {summary}", job, "follow", *options)

    add_text_job(
        "credit-approval", "tune a credit model", credit.run_credit_approval, "seed"
    )
    add_text_job(
        "deposit-ingest", "type the bank calls", deposit.run_deposit_ingest, "strict"
    )
    add_text_job(
        "deposit-vocabulary", "number their categories", deposit.run_category_vocabulary
    )
    add_text_job(
        "deposit-model",
        "predict deposits",
        deposit_models.run_deposit_model,
        "algorithm",
        "seed",
    )
    add_text_job(
        "market-direction", "predict trading days", market.run_market_direction, "seed"
    )
    add_text_job(
        "housing-value", "model home values", housing.run_housing_value, "seed"
    )
    add_text_job(
        "fuel-economy", "model miles per gallon", fuel.run_fuel_economy, "seed"
    )
    add_text_job("movie-catalog", "type the film catalogue", movies.run_catalog_ingest)
    add_text_job(
        "movie-genres", "compare and cluster genres", movies.run_genre_analysis, "seed"
    )
    add_job(
        "score",
        "text files: apply a saved model to every line",
        _run_scoring_job,
        "model",
        "feed",
    )
    add_csv_job(
        "flight-ingest", "check and type flights", flight_jobs.run_flight_ingest
    )
    add_csv_job(
        "flight-network",
        "report on the airports",
        flight_jobs.run_flight_network_on_csv,
        "seed",
    )
    add_table_job(
        "cluster-vectors", "three kinds of k-means", embeddings.run_vector_clustering
    )
    add_table_job(
        "cluster-columns", "power iteration", ratings.run_column_clustering, "seed"
    )
    add_job(
        "graphml-load",
        "GraphML files: load vertices and edges",
        payments.load_graphml_folder,
    )
    add_job(
        "graphml-merge",
        "GraphML files: keep the newest properties",
        payments.merge_graphml_folder,
    )
    add_stream_job(
        "stream-flights",
        "update the graph",
        _wrap_stream_job("flights", start_flight_graph),
    )
    add_stream_job(
        "stream-credit", "score applications", _run_credit_stream_job, "models"
    )
    add_stream_job(
        "stream-scores",
        "track model quality",
        _wrap_stream_job("class_scores", start_daily_metrics),
    )
    add_stream_job(
        "stream-market",
        "track statistics",
        _wrap_stream_job("market_lines", start_market_statistics),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, reusing the active SparkSession if any."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablelearn").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tablelearn {command}")
    job(spark, options.pop("input"), options.pop("output"), **options)
