"""Validation and summary statistics across multiple text feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal
from tablelearn.operators.statistics import summarise_features, compute_matrix_shape
from tablelearn.plans import datasets
from tablelearn.runtime.frames import union_by_name
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.sources.delimited import Feed, drop_min_or_max_line
from tablelearn.sources.feeds import FEEDS
from tablelearn.sources.tables import read_table
from tablelearn.storage.runs import job_run

NUMERIC_DATASETS = (datasets.MARKET, datasets.HOUSING, datasets.AUTO)

# Whether a feed's header sorts after its records. A quoted header sorts before them.
HEADER_SORTS_LAST = {"deposit": False, "market": False, "housing": True, "auto": True}


def run_validation(feeds: Iterable[tuple[Feed, DataFrame]], output: str) -> DataFrame:
    """Write each feed's invalid lines to ``quarantine`` with their rejection reason."""
    rejected_df = union_by_name(feed.rejected(lines) for feed, lines in feeds)
    with job_run(rejected_df.sparkSession, output) as run:
        return run.write("quarantine", rejected_df)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all six feeds' rejected lines, including headers, each with its first failed check."""
    feeds = [(feed, read_table(spark, folder, feed.table)) for feed in FEEDS]
    return run_validation(feeds, new_scratch_path(spark, "validation"))


def strip_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw lines of feeds with a header, dropping the line that sorts first or last."""
    return union_by_name(
        drop_min_or_max_line(
            read_table(spark, folder, f"{name}_lines"), sorts_last
        ).selectExpr(f"{string_literal(name)} AS feed", "*")
        for name, sorts_last in HEADER_SORTS_LAST.items()
    )


def numeric_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid market, housing and auto lines into labelled feature vectors."""
    return _read_feed_examples(spark, folder, NUMERIC_DATASETS)


def column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, variance, non-zero count and norms per feature of the numeric feeds."""
    return summarise_features(numeric_examples(spark, folder), by=["feed"])


def feature_matrix_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each labelled feed's feature matrix."""
    labelled_datasets = (datasets.CREDIT, datasets.DEPOSIT, *NUMERIC_DATASETS)
    return compute_matrix_shape(
        _read_feed_examples(spark, folder, labelled_datasets), by=["feed"]
    )


def _read_feed_examples(
    spark: SparkSession, folder: str, selected_datasets: Iterable[datasets.Dataset]
) -> DataFrame:
    return union_by_name(
        dataset.examples(read_table(spark, folder, dataset.feed.table)).selectExpr(
            f"{string_literal(dataset.feed.name)} AS feed",
            "line_id",
            "label",
            "features",
        )
        for dataset in selected_datasets
    )
