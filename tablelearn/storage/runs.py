"""Batch job output: Parquet tables and small reports that are published atomically."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablelearn.runtime.threads import inherit_local_properties
from tablelearn.storage.files import write_text
from tablelearn.storage.versions import VersionedFolder

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 8


class Run:
    """Writer for one run's ``folder`` under a job's ``output``. Create it with :func:`job_run`."""

    def __init__(
        self, spark: SparkSession, output: str, folder: str, pool: ThreadPoolExecutor
    ) -> None:
        self.spark = spark
        self.output = output
        self.folder = folder
        self._pool = pool
        self._pending: list[Future] = []

    def write(
        self, name: str, table: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table synchronously and return the stored copy for downstream steps."""
        path = f"{self.folder}/{name}"
        table.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(table.schema).parquet(path)

    def write_soon(
        self, name: str, build_fn: Callable[[], DataFrame]
    ) -> Future[DataFrame]:
        """Build and write a table asynchronously. The run waits for it before publishing."""
        future = self._pool.submit(
            inherit_local_properties(self.spark, lambda: self.write(name, build_fn()))
        )
        self._pending.append(future)
        return future

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        write_text(self.spark, f"{self.folder}/{name}", text)

    def report(self, name: str, **entries: Any) -> None:
        """Write the keyword arguments to ``<name>.json``."""
        self.write_text(f"{name}.json", json.dumps(entries, indent=2) + "\n")

    def wait(self) -> None:
        """Wait for the background writes and re-raise the first error, if any."""
        for future in self._pending:
            future.result()


@contextmanager
def job_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Start a run under ``<output>/runs``. It is published only if every step succeeds."""
    runs = VersionedFolder(spark, f"{output}/runs")
    with runs.publish() as folder, ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        run = Run(spark, output, folder, pool)
        yield run
        run.wait()
    log.info("published %s", folder)


def get_latest_run(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest finished run."""
    return VersionedFolder(spark, f"{output}/runs").latest()


def list_finished_runs(spark: SparkSession, output: str) -> list[str]:
    """Return the folders of all finished runs, oldest first."""
    return list(VersionedFolder(spark, f"{output}/runs").versions().values())
