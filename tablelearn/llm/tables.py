"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (all by default) from ``<data_dir>/<name>.parquet``.

    Text costs far more to process than to shuffle, so the table is repartitioned if it has too few
    non-empty partitions to use half of the cores. Otherwise its partitioning is unchanged.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet").select(list(columns) or ["*"])
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if 2 * num_partitions < num_cores else df
