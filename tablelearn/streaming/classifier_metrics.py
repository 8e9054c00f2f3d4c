"""Daily error rate and log loss for each deployed classifier, updated as scores arrive.

There is no watermark, because late rows must count toward their event date however late they
arrive. The state holds only a few aggregates per model and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators.metrics import ERROR_RATE, MEAN_LOG_LOSS
from tablelearn.plans.score_logs import HAS_CLASS, HAS_LABEL, HAS_PROBABILITY
from tablelearn.runtime.frames import aggregate_by
from tablelearn.storage.tables import KeyedTable
from tablelearn.streaming.runner import start_upsert_stream

_SCHEMA = "model_id bigint, score_date date, examples bigint, error_rate double, log_loss double"
_KEY_COLUMNS = ("model_id", "score_date")


def compute_daily_metrics(scores: DataFrame) -> DataFrame:
    """Compute metrics per model and day from batch or streaming ``class_scores`` rows."""
    valid_df = scores.where(f"{HAS_LABEL} AND {HAS_CLASS} AND {HAS_PROBABILITY}")
    return aggregate_by(
        valid_df.selectExpr("*", "CAST(scored_at AS DATE) AS score_date"),
        _KEY_COLUMNS,
        examples="count(1)",
        error_rate=ERROR_RATE,
        log_loss=MEAN_LOG_LOSS,
    )


def start_daily_metrics(
    scores: DataFrame, output: str, follow: bool = False, state_partitions: int = 4
) -> StreamingQuery:
    """Start a streaming query that upserts the daily metrics of ``scores`` into ``output``."""
    table = _table(scores.sparkSession, output)
    checkpoint = f"{output}/checkpoint"
    return start_upsert_stream(
        compute_daily_metrics(scores), table, checkpoint, follow, state_partitions
    )


def read_daily_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored metrics, with one row per model and day."""
    return _table(spark, output).read()


def _table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/metrics", _SCHEMA, _KEY_COLUMNS)
