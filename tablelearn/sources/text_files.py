"""Read a folder of text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import checkpoint_table


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(line_id, line)``, numbered from 1 across all files in path order.

    Line ids do not depend on how Spark splits the files, so seeded splits of the same input are
    reproducible on any cluster.
    """
    return number_lines(scan_lines(spark, folder)).drop("path")


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` with its ``path``, split offset (``start``) and increasing ``serial``."""
    return spark.read.text(folder, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS serial",
    )


def number_lines(scan_df: DataFrame, is_pinned: bool = False) -> DataFrame:
    """Return ``(line_id, line, path)`` for scanned files, shuffling only per-split counts.

    Filtering lines beforehand does not change the ids, provided that the first and last line of
    each split are retained.
    """
    lines_df = scan_df if is_pinned else checkpoint_table(scan_df)
    splits_df = aggregate_by(
        lines_df,
        ["path", "start"],
        lines="max(serial) - min(serial) + 1",
        last_serial="max(serial)",
    )
    offsets_df = with_running_totals(
        splits_df, [], ["path", "start"], lines="lines"
    ).selectExpr("path", "start", "running_lines - last_serial AS shift")
    joined_df = LookupTable.of(offsets_df).attach(lines_df, ["path", "start"])
    return joined_df.selectExpr("serial + shift AS line_id", "line", "path")
