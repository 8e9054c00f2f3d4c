"""Test that job runs, models and tables are written atomically."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tablelearn.learning.linear import LinearModel
from tablelearn.learning.trees import fit_trees
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.storage.models import load_model, save_model
from tablelearn.storage.runs import list_finished_runs, job_run
from tablelearn.storage.tables import AppendTable, KeyedTable
from tests.support import JobOutput, make_examples_df

KEY_AMOUNT_SCHEMA = "key bigint, amount bigint"


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr("tablelearn.storage.tables.MIN_BATCHES_PER_SNAPSHOT", 2)


def test_failed_run_preserves_previous_output(spark, tmp_path):
    with job_run(spark, str(tmp_path)) as run:
        run.write("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="made-up failure"), job_run(
        spark, str(tmp_path)
    ) as run:
        run.write("numbers", spark.range(5))
        run.write_soon(
            "broken",
            lambda: spark.range(1).selectExpr(
                "int(raise_error('made-up failure')) AS n"
            ),
        )
    assert len(list_finished_runs(spark, str(tmp_path))) == 1
    assert JobOutput(spark, tmp_path).table("numbers").count() == 3


def test_save_model_supersedes_previous_and_incomplete_versions(spark, tmp_path):
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, model_dir)
    linear_model = LinearModel.of([0.1, -1e-300], float("inf"))
    save_model(spark, model_dir, linear_model)
    # Simulate a partial write left by an interrupted save.
    (tmp_path / "000001-stopped").mkdir()
    (tmp_path / "000001-stopped" / "model.json").write_text('{"algor')
    assert load_model(spark, model_dir) == linear_model

    tree_model = fit_trees(
        make_examples_df(spark, [[1], [2]], [0, 1]), 1, "line_id", "tree"
    )
    save_model(spark, model_dir, tree_model)
    assert load_model(spark, model_dir).rules(["x"]) == tree_model.rules(["x"])


def sum_by_key(rows):
    return aggregate_by(rows, ["key"], amount="sum(amount)")


def test_keyed_table_upserts_each_batch_once_across_snapshots(spark, tmp_path):
    sums = KeyedTable(
        spark, f"{tmp_path}/sums", KEY_AMOUNT_SCHEMA, ["key"], combine=sum_by_key
    )
    latest = KeyedTable(spark, f"{tmp_path}/latest", KEY_AMOUNT_SCHEMA, ["key"])
    assert sums.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3):
        sums.upsert(
            create_local_df(spark, [(batch_id, 1), (9, 10)], KEY_AMOUNT_SCHEMA),
            batch_id,
        )
        latest.upsert(
            create_local_df(
                spark, [(batch_id % 3, batch_id), (9, 10)], KEY_AMOUNT_SCHEMA
            ),
            batch_id,
        )
    assert sorted(sums.read().collect()) == [(0, 1), (1, 1), (2, 1), (3, 1), (9, 40)]
    assert spark.read.parquet(sums.folder.latest()).count() == 2

    latest.upsert(create_local_df(spark, [(9, None)], KEY_AMOUNT_SCHEMA))
    assert sorted(latest.read().collect()) == [(0, 3), (1, 1), (2, 2), (9, None)]


def test_keyed_table_compacts_only_when_deltas_outgrow_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], combine=sum_by_key
    )
    for batch_size in (50, 1, 1, 1, 1, 1, 1, 46, 1, 1):
        table.upsert(spark.range(batch_size).selectExpr("id AS key", "1L AS amount"))
    row_counts = [
        pq.read_table(path).num_rows for path in table.folder.versions().values()
    ]
    assert row_counts == [50, 1, 50, 1, 1, 1, 1, 46, 50, 1]


def test_append_table_returns_stored_rows_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA)
    for attempt, batch_id in enumerate((0, 0, 1, 1)):
        stored_df = table.append(
            create_local_df(spark, [(batch_id, attempt)], KEY_AMOUNT_SCHEMA), batch_id
        )
        assert stored_df.collect() == [(batch_id, 2 * batch_id)]
    assert sorted(table.read().collect()) == [(0, 0), (1, 2)]
