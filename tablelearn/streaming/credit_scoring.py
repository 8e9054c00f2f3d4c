"""Score a stream of credit applications with a saved logistic regression model.

The query is stateless and needs no shuffle. Each line is read and parsed once, then written to one
of two partitions of a single table. Spark's file sink commits each batch's files to a metadata log,
so a batch's scores and quarantined lines become visible atomically and exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.functions.numeric import clamped_sigmoid
from tablelearn.learning.linear import LinearModel
from tablelearn.plans.datasets import CREDIT
from tablelearn.plans.saved_models import get_valid_models
from tablelearn.runtime.frames import create_local_df
from tablelearn.storage.files import list_names
from tablelearn.streaming.runner import start

_SCORE_SCHEMA = "line_id bigint, model_id bigint, probability double, prediction double"
_QUARANTINE_SCHEMA = (
    "feed string, line_id bigint, line string, field_count int, reason string"
)


def start_credit_scoring(
    lines_df: DataFrame, saved_models_df: DataFrame, output: str, follow: bool = False
) -> list[StreamingQuery]:
    """Append a stream to ``<output>/lines``, partitioned by ``outcome`` (scored or quarantined).

    Uses the valid logistic credit model with the lowest id. If there is none, no query is started
    and the applications remain unprocessed until a later run.
    """
    model_row = (
        get_valid_models(saved_models_df, [CREDIT], ["logistic"])
        .orderBy("model_id")
        .first()
    )
    if model_row is None:
        return []
    model = LinearModel.of(model_row.weights, model_row.intercept or 0.0)
    score_expr = (
        f"struct(line_id, bigint({model_row.model_id}) AS model_id, "
        f"{clamped_sigmoid('score')} AS probability, prediction)"
    )
    outcomes_df = model.classify(CREDIT.checked(lines_df), CREDIT.layout).selectExpr(
        "if(rejection IS NULL, 'scored', 'quarantined') AS outcome",
        f"if(rejection IS NULL, {score_expr}, NULL) AS scored",
        "rejection AS quarantined",
    )
    writer = outcomes_df.writeStream.format("parquet").partitionBy("outcome")
    return [
        start(
            writer.option("path", f"{output}/lines"),
            f"{output}/checkpoint/lines",
            follow,
        )
    ]


def read_credit_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores committed so far."""
    return _read_outcome(spark, output, "scored", _SCORE_SCHEMA)


def read_credit_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines committed so far, each with its rejection reason."""
    return _read_outcome(spark, output, "quarantined", _QUARANTINE_SCHEMA)


def _read_outcome(
    spark: SparkSession, output: str, outcome: str, schema: str
) -> DataFrame:
    """Read one partition via the table root, since the sink's metadata log only applies there."""
    if not list_names(spark, f"{output}/lines"):
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(f"{outcome} struct<{schema}>, outcome string")
    return (
        reader.parquet(f"{output}/lines")
        .where(f"outcome = '{outcome}'")
        .select(f"{outcome}.*")
    )
