"""Helpers for comparing results and inspecting job output."""

import json
import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.pandas.types import from_arrow_schema

from tablelearn.runtime.frames import create_local_df
from tablelearn.sources.tables import LINES_SCHEMA, SCHEMAS
from tablelearn.storage.runs import get_latest_run


def run_sql(sql, folder):
    """Run a DuckDB query over the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(table, sql, folder):
    expected = run_sql(sql, folder)
    assert (
        table.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(table.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_flatten, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def assert_split_fractions(splits, fractions):
    assert set(splits) == set(fractions)
    for name, fraction in fractions.items():
        assert abs(np.mean(splits == name) - fraction) < 2 / math.sqrt(len(splits))


def query_examples(sql, folder):
    """Return the IDs, labels and feature matrix from a parenthesised subquery, ordered by ID."""
    columns = run_sql(f"SELECT * FROM {sql} ORDER BY line_id", folder).to_pydict()
    return (
        np.array(columns["line_id"]),
        np.array(columns["label"]),
        np.array(columns["features"]),
    )


def make_examples_df(spark, features, labels):
    """Build a multi-partition DataFrame of examples from a NumPy feature matrix and labels."""
    rows = zip(
        range(len(labels)), map(float, labels), np.asarray(features, float), strict=True
    )
    df = create_local_df(
        spark, rows, "line_id bigint, label double, features array<double>"
    )
    return df.repartition(3)


def make_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines, start=1), LINES_SCHEMA)


def to_pandas_by_line_id(table):
    """Convert a Spark DataFrame to pandas, sorted by ``line_id``."""
    return table.toArrow().sort_by("line_id").to_pandas()


def get_executed_plan(table):
    """Run the query so the adaptive plan is final, then return the physical plan as text."""
    table.collect()
    with redirect_stdout(StringIO()) as buffer:
        table.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class JobOutput:
    """Reader for the latest run in a job's output folder."""

    def __init__(self, spark, output):
        self.spark = spark
        self.folder = Path(get_latest_run(spark, str(output)))

    def table(self, name):
        return self.spark.read.parquet(str(self.folder / name))

    def text(self, name):
        return (self.folder / name).read_text()

    def report(self, name):
        return json.loads(self.text(f"{name}.json"))


def _flatten(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return [len(value), *(leaf for item in value for leaf in _flatten(item))]
    return [value]


def _sort_key(leaves):
    non_floats = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return non_floats, [leaf for leaf in leaves if isinstance(leaf, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
