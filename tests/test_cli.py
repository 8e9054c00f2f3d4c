"""End-to-end CLI tests for each input format, from input folder to published results."""

import pytest

from tablelearn import cli
from tablelearn.plans import flights_sql, housing, payments
from tablelearn.sources.flight_csv import write_flight_csv
from tablelearn.sources.tables import read_table
from tablelearn.streaming.credit_scoring import read_credit_scores
from tablelearn.streaming.market_statistics import read_market_statistics
from tests.made_up_tables import GRAPHML_FILES
from tests.support import JobOutput, assert_matches_sql, assert_same_rows


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in", tmp_path / "out"


def run(*args):
    cli.main(list(map(str, args)))


def test_housing_value_reads_text_files(spark, tiny_tables, folders):
    lines = [
        row.line
        for row in sorted(read_table(spark, tiny_tables, "housing_lines").collect())
    ]
    (folders[0] / "housing.csv").write_text("\n".join(lines))
    run("housing-value", *folders, "--seed", 5)
    labels = JobOutput(spark, folders[1]).table("predictions").select("label").collect()
    assert_same_rows(
        labels, housing.housing_value_job(spark, tiny_tables).select("label").collect()
    )


def test_flight_network_reads_csv_files(spark, tiny_tables, tmp_path):
    write_flight_csv(
        read_table(spark, tiny_tables, "flights").repartition(2), f"{tmp_path}/csv"
    )
    run("flight-network", tmp_path / "csv", tmp_path / "out")
    output = JobOutput(spark, tmp_path / "out")
    assert_matches_sql(
        output.table("summary"), flights_sql.NETWORK_SUMMARY, tiny_tables
    )
    assert_matches_sql(
        output.table("longest_edges"), flights_sql.LONGEST_EDGES, tiny_tables
    )
    quarantine_sql = (
        "SELECT * FROM flights WHERE origin_id + dest_id + dist + arrival_delay IS NULL"
    )
    assert_matches_sql(output.table("quarantine"), quarantine_sql, tiny_tables)
    assert (
        output.table("edge_sample").count()
        == output.table("longest_from_home").count()
        == 5
    )


def test_graphml_files_load_incrementally_without_duplicates(spark, folders):
    for n_files in (6, 7):
        for i, text in enumerate(GRAPHML_FILES[:n_files]):
            (folders[0] / f"{9 - i}.graphml").write_text(text)
        run("graphml-load", *folders)
        manifest = payments.read_loaded_table(
            spark, str(folders[1]), "files"
        ).toPandas()
        assert sorted(manifest.file_id) == list(range(1, n_files + 1))
    assert manifest.path.is_unique and manifest.accepted.sum() == 3
    assert (
        payments.read_loaded_table(spark, str(folders[1]), "edges").count()
        == manifest.edges.sum()
        == 4
    )

    run("graphml-merge", *folders)
    assert payments.read_merged_vertices(spark, str(folders[1])).count() == 3


def test_streaming_commands_read_parquet_files(spark, tiny_tables, tmp_path):
    for feed in ("credit", "market"):
        read_table(spark, tiny_tables, f"{feed}_lines").write.parquet(
            f"{tmp_path}/{feed}"
        )
    run(
        "stream-credit",
        tmp_path / "credit",
        tmp_path / "a",
        "--models",
        f"{tiny_tables}/saved_models.parquet",
    )
    run("stream-market", tmp_path / "market", tmp_path / "b")
    assert not read_credit_scores(spark, f"{tmp_path}/a").isEmpty()
    assert read_market_statistics(spark, f"{tmp_path}/b").count() == 7


def test_deposit_model_rejects_unknown_algorithm(folders, capsys):
    with pytest.raises(SystemExit):
        run("deposit-model", *folders, "--algorithm", "guess")
    assert "boosted_trees" in capsys.readouterr().err
