"""Test the code paths for large or skewed data by forcing them on small datasets."""

import os
import re
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD, TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablelearn.operators import graph, propagation, similarity
from tablelearn.operators.blocks import RowBlocks, reduce_rows
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.plans import (
    deposit,
    deposit_models,
    embeddings,
    flights,
    movies,
    ratings,
    ratings_sql,
    score_logs,
)
from tablelearn.runtime.scratch import (
    checkpoint_table,
    new_scratch_path,
    get_shared_dir,
)
from tablelearn.runtime.session import bind_to_session, create_isolated_session
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
)


@pytest.fixture
def many_tasks(spark, as_if_large):
    """Use enough shuffle partitions to expose the skew from a hot key."""
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    return spark.range(24_000, numPartitions=24).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def max_task_fraction(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_are_exact_and_split_large_groups(skewed):
    result_df = with_running_totals(skewed, ["key"], ["id"], ids="id")
    expected_df = skewed.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key ORDER BY id)",
        "sum(id) OVER (PARTITION BY key)",
    )
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert max_task_fraction(result_df) < 0.1


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_shuffle_rows_once(skewed, capsys):
    df_class = type(skewed)
    df = skewed.selectExpr("*", "string(id) AS payload")
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        result_df = with_running_totals(df, ["key"], ["id"], ids="id")
    assert not any(
        "Exchange" in get_executed_plan(call.args[0]) for call in spy.call_args_list
    )
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"Exchange\nInput .*payload", plan)) == 1
        and "from_json" not in plan
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "place",
    [
        "CASE id WHEN 0 THEN NULL WHEN 3 THEN double('NaN') WHEN 6 THEN double('-inf') "
        "WHEN 9 THEN double('inf') ELSE -(id - 12000) / 7 END",
        r"if(id = 0, NULL, elt(int(id % 4) + 1, '', '\"\\', 'é', '😀') || id)",
        "timestamp_micros(id * 1001)",
    ],
)
def test_running_totals_support_any_sort_key_type(skewed, place):
    df = skewed.selectExpr("key", f"{place} AS place", "nullif(id % 5, 4) AS amount")
    result_df = with_running_totals(df, ["key"], ["place"], amount="amount")
    expected_df = df.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY key ORDER BY place)",
        "sum(amount) OVER (PARTITION BY key)",
    )
    actual, expected = (
        sorted(repr(tuple(row)) for row in t.collect())
        for t in (result_df, expected_df)
    )
    assert actual == expected and max_task_fraction(result_df) < 0.1


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("count", [0, 1, 3000])
def test_running_totals_handle_empty_input_and_duplicate_rows(spark, count):
    df = spark.range(count).selectExpr("id DIV 2 AS place")
    result_df = with_running_totals(df, [], ["place"], rows="1L")
    assert_same_rows(
        result_df.collect(), [(n // 2, n + 1, count) for n in range(count)]
    )


@pytest.mark.usefixtures("many_tasks")
def test_lookup_is_broadcast_below_threshold_and_salted_above(spark, skewed):
    names_df = spark.range(12_000).selectExpr(
        "int(id) AS key", "repeat('x', 100) AS name"
    )
    expected = skewed.join(names_df, "key", "left").collect()
    for threshold, should_broadcast in (("2m", True), ("1m", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = LookupTable.of(names_df).attach(skewed, ["key"])
            assert (
                "BroadcastHashJoin" in get_executed_plan(joined_df)
            ) == should_broadcast
            assert_same_rows(joined_df.collect(), expected)
            assert max_task_fraction(joined_df) < 0.2


@pytest.mark.usefixtures("as_if_large")
def test_sharding_high_degree_vertex_preserves_pagerank(spark, monkeypatch):
    monkeypatch.setattr(propagation, "LINKS_PER_SHARD", 7)
    star_edges_df = spark.range(1, 101).selectExpr("0L AS src", "id AS dst")
    ranks = graph.pagerank(star_edges_df, 0.1).orderBy("id").toPandas().pagerank
    assert list(ranks) == pytest.approx([0.15] + [0.15 + 0.85 * 0.15 / 100] * 100)


@pytest.mark.usefixtures("as_if_large")
def test_superstep_does_not_reshuffle_cached_edges(spark, monkeypatch):
    edges = LookupTable.of(
        spark.range(100).selectExpr("id AS src", "id + 1 AS dst", "1D AS weight")
    )
    vertices_df = spark.range(101).selectExpr(
        "id", "1L AS fan_out", "0D AS value", "1D AS signal"
    )
    monkeypatch.setattr(propagation, "pin_measuring", get_executed_plan)
    with propagation.PregelRunner(
        edges, propagation.VertexProgram("signal", "max(value)", "sum(message)")
    ) as runner:
        plan = runner.advance(vertices_df, 1).splitlines()
    cache_index = next(
        i for i, line in enumerate(plan) if "TableCacheQueryStage" in line
    )
    assert not any("Exchange" in line for line in plan[cache_index - 2 : cache_index])


def test_tiling_rows_preserves_cosine_similarity(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(similarity, "CELLS_PER_TILE", 2)
    assert_matches_sql(
        ratings.column_cosine(spark, tiny_tables),
        ratings_sql.COLUMN_COSINES,
        tiny_tables,
    )


def test_tree_reduce_covers_all_rows_and_skips_empty_partitions(spark):
    df = spark.range(900, numPartitions=9).where("id >= 200")
    total = reduce_rows(df, "array(id, 1)", lambda block: block.sum(axis=0), fan_in=3)
    assert list(total) == [sum(range(200, 900)), 700]
    with pytest.raises(PythonException, match="equally long"):
        reduce_rows(df, "array_repeat(1, int(id % 2) + 1)", len)


def test_tree_reduce_uses_one_python_worker_per_task(spark):
    def get_task_pids():
        task = TaskContext.get()
        return {(task and task.taskAttemptId(), os.getpid())}

    # A Python RDD transformation would run in a second worker, alongside the one aggregating blocks.
    with patch.object(RDD, "mapPartitionsWithIndex", side_effect=AssertionError):
        row_count, task_pids = reduce_rows(
            spark.range(900, numPartitions=9),
            "array(id)",
            lambda block: (len(block), get_task_pids()),
            lambda left, right: (
                left[0] + right[0],
                left[1] | right[1] | get_task_pids(),
            ),
            fan_in=2,
        )
    assert row_count == 900 and len(dict(task_pids)) == len(task_pids) > 10


def test_blocks_are_rebuilt_after_cache_eviction(spark):
    with RowBlocks(
        spark.range(50_001, numPartitions=3), "array(id, id % 2, 1, -0.5)"
    ) as blocks:
        cached_sums = blocks.reduce(lambda block: block.sum(axis=0))
    assert list(cached_sums) == [sum(range(50_001)), 25_000, 50_001, -25_000.5]
    assert np.array_equal(blocks.reduce(lambda block: block.sum(axis=0)), cached_sums)


def test_checkpoint_is_stored_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    lineage = checkpoint_table(spark.range(5)).rdd.toDebugString().decode()
    assert (
        "ReliableCheckpointRDD" in lineage
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "test").startswith(shared_dir)


def test_isolated_session_inherits_config_and_scopes_overrides_to_its_scans(
    spark, tiny_tables
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    timezone_key = "spark.sql.session.timeZone"
    original = spark.conf.get(max_bytes_key)
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        isolated = create_isolated_session(spark, {max_bytes_key: "1k"})
    assert (isolated.conf.get(timezone_key), spark.conf.get(max_bytes_key)) == (
        "Asia/Tokyo",
        original,
    )
    scan_df = bind_to_session(
        spark, isolated.read.parquet(f"{tiny_tables}/flights.parquet")
    )
    assert scan_df.sparkSession is spark and scan_df.rdd.getNumPartitions() > 10
    assert not spark.catalog.listTables("global_temp", "moved_*")


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("query", "fragments"),
    [
        (
            flights.longest_edges_from,
            ["GreaterThan(dist,1000)", "TakeOrderedAndProject"],
        ),
        (
            flights.top_degree_airports,
            [
                "ReadSchema: struct<origin_id:bigint,dest_id:bigint,arrival_delay:int,dist:int>",
                "row_number(), 3, Partial",
            ],
        ),
        (flights.airport_code_lookup, ["EqualTo(origin_code,BOS)"]),
        (ratings.entries_to_rows, ["EqualTo(matrix,b)", "LessThanOrEqual(j,15)"]),
        (score_logs.classification_error, ["In(label, [0.0,1.0])", "partial_count"]),
    ],
)
def test_filters_columns_and_limits_are_pushed_down(
    spark, tiny_tables, query, fragments
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(query(spark, tiny_tables))
    assert [fragment for fragment in fragments if fragment not in plan] == []


@pytest.mark.parametrize(
    ("query", "pins", "packings"),
    [
        (deposit.deposit_ingest, 0, 0),
        (deposit_models.deposit_model_comparison, 4, 1),
        (embeddings.clustering_cost, 2, 0),
        (movies.movie_genre_job, 2, 3),
    ],
)
def test_intermediate_datasets_are_checkpointed_once(
    spark, tiny_tables, query, pins, packings
):
    df_class = type(spark.range(0))
    with (
        patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as df_spy,
        patch.object(
            RDD, "checkpoint", autospec=True, side_effect=RDD.checkpoint
        ) as rdd_spy,
    ):
        query(spark, tiny_tables).collect()
    assert (df_spy.call_count, rdd_spy.call_count) == (pins, packings)
