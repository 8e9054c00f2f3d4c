"""Term deposit marketing calls: ingestion, encoding and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.rows import deduplicate_with_counts
from tablelearn.operators.statistics import compute_pearson_correlations
from tablelearn.operators.vocabulary import build_vocabulary
from tablelearn.plans.datasets import DEPOSIT
from tablelearn.plans.reports import write_validated_lines
from tablelearn.runtime.scratch import new_scratch_path
from tablelearn.sources.delimited import TEXT
from tablelearn.storage.runs import job_run


def run_deposit_ingest(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write valid lines from both schema versions to the typed ``calls`` table, and return it.

    Headers are skipped. Other invalid lines are quarantined, or fail the job if ``strict`` is set.
    """
    feed = DEPOSIT.feed
    if strict:
        feed.require_clean(lines)
    with job_run(lines.sparkSession, output) as run:
        calls = feed.checked(lines).selectExpr(
            "* EXCEPT (answer)", "answer = 'yes' AS subscribed"
        )
        return write_validated_lines(run, "calls", calls)


def run_category_vocabulary(lines: DataFrame, output: str) -> DataFrame:
    """Write and return the ``vocabulary`` of the categorical fields in the valid lines."""
    fields = enumerate(DEPOSIT.feed.fields.items())
    categorical_fields = {
        position: name for position, (name, field_type) in fields if field_type is TEXT
    }
    with job_run(lines.sparkSession, output) as run:
        return run.write(
            "vocabulary",
            build_vocabulary(DEPOSIT.feed.records(lines), categorical_fields),
        )


def deposit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per valid line. Legacy lines have null economic indicators."""
    return run_deposit_ingest(
        DEPOSIT.lines(spark, folder), new_scratch_path(spark, "calls")
    )


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a slot to every category in the calls, including those not in the fixed layout."""
    return run_category_vocabulary(
        DEPOSIT.lines(spark, folder), new_scratch_path(spark, "vocabulary")
    )


def deposit_one_hot_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated calls as dense vectors, with their occurrence counts."""
    deduplicated = deduplicate_with_counts(
        DEPOSIT.compact(DEPOSIT.lines(spark, folder)), "line_id"
    )
    return DEPOSIT.with_features(deduplicated).select(
        "line_id", "label", "features", "copies"
    )


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pearson correlation of every feature pair over the distinct calls."""
    examples = DEPOSIT.training_examples(DEPOSIT.lines(spark, folder))
    return compute_pearson_correlations(examples, "features", DEPOSIT.layout.width)
