"""Schemas and reader for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_id bigint, line string"

# Flight schema: column names and types, in file order.
FLIGHT_FIELDS = {
    "day_of_month": "int",
    "day_of_week": "int",
    "carrier": "string",
    "tail_num": "string",
    "flight_num": "int",
    "origin_id": "bigint",
    "origin_code": "string",
    "dest_id": "bigint",
    "dest_code": "string",
    "sched_dep_time": "int",
    "actual_dep_time": "int",
    "dep_delay": "int",
    "sched_arr_time": "int",
    "actual_arr_time": "int",
    "arrival_delay": "int",
    "elapsed_time": "int",
    "dist": "int",
}

SCHEMAS = {
    "credit_lines": LINES_SCHEMA,
    "deposit_lines": LINES_SCHEMA,
    "market_lines": LINES_SCHEMA,
    "housing_lines": LINES_SCHEMA,
    "auto_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "flights": ", ".join(f"{name} {dtype}" for name, dtype in FLIGHT_FIELDS.items()),
    "graphml_files": "file_id bigint, xml_text string",
    "saved_models": (
        "model_id bigint, feed string, kind string, weights array<double>, intercept double"
    ),
    "class_scores": (
        "request_id bigint, model_id bigint, scored_at timestamp_ntz, "
        "probability double, prediction double, label double"
    ),
    "regression_scores": (
        "request_id bigint, model_id bigint, scored_at timestamp_ntz, "
        "prediction double, label double, weight double"
    ),
    "matrix_entries": "matrix string, i bigint, j bigint, val double",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
