"""Small-file I/O on any Hadoop-compatible file system, such as HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.text import string_literal


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file and any missing parent folders. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``url`` of every input file of a scan, including empty files.

    The DataFrame is built from Spark's file index in the JVM, so no paths pass through Python.
    """
    spark = scan_df.sparkSession
    urls = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, string_encoder).toDF(), spark
    ).toDF("url")


def relative_path_sql(spark: SparkSession, root: str) -> str:
    """Build SQL for a row's source file path relative to ``root``, regardless of its location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    prefix = file_system.makeQualified(hadoop_path).toUri().getRawPath()
    start_expr = f"instr(_metadata.file_path, {string_literal(prefix)}) + {len(prefix)}"
    return f"substr(_metadata.file_path, {start_expr})"
