"""Concurrent submission of independent Spark actions to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def inherit_local_properties(
    spark: SparkSession, action: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap ``action`` to inherit the caller's job group and scheduler pool in another thread."""
    return inheritable_thread_target(spark)(action)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inherit_local_properties(spark, action)) for action in actions
        ]
    return [future.result() for future in futures]
