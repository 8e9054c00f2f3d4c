"""The shared scratch directory, and checkpoints and staged tables that survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="tablelearn-")
        if posixpath.normpath(urlsplit(shared_dir).path) not in (
            sc.getCheckpointDir() or ""
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as a reliable checkpoint so that repeated reads do not recompute it."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def pin_measuring(
    table: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``table`` and evaluate the named SQL aggregates over it in the same pass."""
    observed_df, observation = observe_metrics(table, agg_exprs)
    return checkpoint_table(observed_df), observation.get


def stage_table(
    table: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``table`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, a staged table supports column pruning and has accurate size statistics.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark, prefix)
    table.write.options(**options or {}).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def stage_with_metrics(
    table: DataFrame, prefix: str, /, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``table`` and evaluate the named SQL aggregates over it in the same pass."""
    observed_df, observation = observe_metrics(table, agg_exprs)
    return stage_table(observed_df, prefix), observation.get


def observe_metrics(
    table: DataFrame, agg_exprs: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Observe the named SQL aggregates during the next action on the returned DataFrame."""
    observation = Observation()
    agg_cols = [F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
    return table.observe(observation, *agg_cols), observation
