"""Test that flight CSV ingestion loses no records. All valid and malformed records are synthetic."""

import math
import random

import pytest

from tablelearn import cli
from tablelearn.plans import flight_jobs, flights
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.sources import csv_records
from tablelearn.sources.flight_csv import (
    SchemaError,
    read_flight_csv,
    build_schema_report,
    build_type_inference_aggs,
    write_flight_csv,
)
from tablelearn.sources.tables import FLIGHT_FIELDS, SCHEMAS, read_table
from tests.support import JobOutput, assert_same_rows, get_executed_plan, settings

HEADER = ",".join(FLIGHT_FIELDS)
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "4k"}


def record(number, **texts):
    overrides = {"flight_num": number, "dest_id": number, **texts}
    return ",".join(str(overrides.get(name, 1)) for name in FLIGHT_FIELDS)


def write(path, records, header=HEADER, ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(ending.join([header, *records, ""]).encode())


def infer_types(df):
    return build_schema_report(
        aggregate_by(df, [], **build_type_inference_aggs()).first().asDict()
    )["inferred"]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 37)
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 6)


@pytest.fixture
def pinned_tables(spark, monkeypatch):
    """Capture every DataFrame checkpointed during the test."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def test_flights_round_trip_through_csv(spark, odd_tables, tmp_path):
    source_df = read_table(spark, odd_tables, "flights")
    write_flight_csv(source_df.repartition(5), f"{tmp_path}/csv")
    result_df = flight_jobs.run_flight_ingest(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out"
    )
    rows = [
        [None if value == "" else value for value in row] for row in source_df.collect()
    ]
    expected = [(*row, "incomplete" if None in row else "accepted") for row in rows]
    assert_same_rows(result_df.collect(), expected)
    output = JobOutput(spark, tmp_path / "out")
    inferred = output.report("schema")["inferred"]
    data_types = [inferred[name] for name in ("dist", "dest_id", "carrier")]
    assert data_types == ["int", "bigint", "string"]
    assert output.table("flights/status=accepted").count() == 1


@pytest.mark.parametrize("command", ["flight-ingest", "flight-network"])
def test_unclosed_quote_quarantines_only_affected_row(spark, tmp_path, command):
    records = [
        record(number, tail_num='"N1' if number == 10 else "N1")
        for number in range(1000)
    ]
    write(tmp_path / "csv" / "a.csv", records)
    cli.main([command, f"{tmp_path}/csv", f"{tmp_path}/out"])
    output = JobOutput(spark, tmp_path / "out")
    if command == "flight-network":
        assert output.table("summary").first().edges == 999
        output = JobOutput(spark, tmp_path / "out" / "ingest")
    assert output.table("flights/status=accepted").count() == 999
    (quarantined_row,) = output.table("flights/status=quarantined").collect()
    assert (quarantined_row.reason, quarantined_row.record) == ("quote", records[10])
    assert quarantined_row.path.endswith("/a.csv")


def test_quarantine_keeps_raw_text_and_reason(spark, tmp_path):
    reasons_by_record = {
        record(1) + ",18": "field_count",
        record(2)[:-2]: "field_count",
        record(3, dist="far"): "number",
        record(4, dep_delay=2**31): "number",
        record(5, elapsed_time=1.5): "number",
        record(6, tail_num='"a"b'): "quote",
        record(7, carrier='""'): "incomplete",
    }
    write(
        tmp_path / "csv" / "a.csv",
        [*reasons_by_record, "", HEADER, record(8, carrier="007", dist='"9"')],
    )
    rows = flight_jobs.run_flight_ingest(
        spark, f"{tmp_path}/csv", str(tmp_path)
    ).collect()
    assert [(row.carrier, row.dist) for row in rows if row.status == "accepted"] == [
        ("007", 9)
    ]
    assert sum(set(row[:-1]) == {None} for row in rows) == 6
    output = JobOutput(spark, tmp_path)
    quarantine_df = output.table("flights/status=quarantined")
    assert dict(quarantine_df.select("record", "reason").collect()) == reasons_by_record
    unexpected_types = {
        "dep_delay": "bigint",
        "elapsed_time": "double",
        "dist": "string",
    }
    assert output.report("schema")["unexpected"] == unexpected_types


def test_type_inference_skips_reparsing_when_typed_value_suffices(spark, tmp_path):
    write(tmp_path / "a.csv", [record(1, carrier="AA")])
    records_df = read_flight_csv(spark, str(tmp_path))
    inferred = infer_types(
        records_df.selectExpr(*FLIGHT_FIELDS, "array_repeat('.5', 17) AS texts")
    )
    assert (inferred["carrier"], inferred["dist"]) == ("string", "int")


@pytest.mark.parametrize(
    "kinds",
    [
        {"007": "int", "+9000000000": "bigint", ".5": "double", "9E": "string"},
        {"-1e3": "double", ":": "string", " 7": "string", "": "string"},
    ],
)
def test_infers_string_and_numeric_field_types_from_values(spark, tmp_path, kinds):
    string_fields = dict(
        zip(["carrier", "tail_num", "origin_code", "dest_code"], kinds, strict=True)
    )
    numeric_fields = {
        "dist": "",
        "origin_id": 2**31 - 1,
        "dest_id": 2**31,
        "dep_delay": "1.5",
    }
    write(
        tmp_path / "a.csv",
        [record(1, **string_fields, **numeric_fields)] * 2 + ["," * 16, "short"],
    )
    inferred = infer_types(read_flight_csv(spark, str(tmp_path)))
    assert [inferred[name] for name in string_fields] == list(kinds.values())
    assert [inferred[name] for name in numeric_fields] == [
        "string",
        "int",
        "bigint",
        "double",
    ]


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_malformed_records_are_isolated_across_splits_and_blocks(
    spark, tmp_path, ending
):
    texts = [
        "plain",
        'A,"B"\nC',
        "\n",
        ",\n\n,",
        "a\rb\r\n",
        '"\0',
        " \t",
        f"x\n{record(0)}\ny",
    ]
    rng, records, expected = random.Random(0), [], []
    for number in range(900):
        text = rng.choice(texts)
        line = record(number, tail_num='"{}"'.format(text.replace('"', '""')))
        line, *expected_row = rng.choice(
            [(line, number, text, "accepted")] * 3
            + [
                ('1,1,X,"N1', None, None, "quote"),
                (record(number), number, "1", "accepted"),
            ]
            + [(line + ",18", None, None, "field_count")] * (text != texts[-1])
        )
        records.append(line)
        expected.append(expected_row)
    write(tmp_path / "a.csv", records, ending=ending)
    with settings(spark, SMALL_SPLITS):
        result_df = read_flight_csv(spark, str(tmp_path)).select(
            "flight_num", "tail_num", "status"
        )
        assert_same_rows(result_df.collect(), expected)


def test_plain_files_are_split_without_shuffle_alongside_multiline_files(
    spark, tmp_path
):
    write(tmp_path / "plain.csv", map(record, range(600)))
    with settings(spark, SMALL_SPLITS):
        assert "Exchange hash" not in get_executed_plan(
            read_flight_csv(spark, str(tmp_path))
        )
        write(tmp_path / "other.csv", [record(1, tail_num='"a\nb"')])
        result_df = read_flight_csv(spark, str(tmp_path))
        rows = result_df.selectExpr(
            "tail_num", "spark_partition_id() AS task"
        ).collect()
    assert (
        len(rows) == 601 and len({row.task for row in rows if row.tail_num == "1"}) > 4
    )


def test_single_line_records_in_multiline_file_skip_checkpoint_and_shuffle(
    spark, tmp_path, pinned_tables
):
    irregular_records = [
        record(1, tail_num='"a\n\nb,c\nd"'),
        '1,1,X,"N1',
        record(2, tail_num='"a\nb"'),
    ]
    records = [*map(record, range(200)), *irregular_records] * 5
    write(tmp_path / "a.csv", records)
    with settings(spark, SMALL_SPLITS):
        result_df = read_flight_csv(spark, str(tmp_path))
        assert sorted(row.record for row in result_df.collect()) == sorted(records)
        assert (
            "Exchange hash" not in get_executed_plan(result_df)
            and get_executed_plan(result_df).count("FileScan") == 1
        )
    assert max(df.count() for df in pinned_tables) < len(records) / 10


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_only_files_with_record_inside_quoted_field_are_fully_checkpointed(
    spark, tmp_path, pinned_tables, broadcast_limit
):
    files = {
        "quoting.csv": [
            *map(record, range(90)),
            record(1, tail_num=f'"x\n{record(1)}\ny"'),
        ],
        "broken.csv": [*map(record, range(400)), *[record(2, tail_num='"a\nb"')] * 2],
        "plain.csv": [record(3), record(3), "short", "short", "," * 16],
        "no-records.csv": [],
    }
    for name, records in files.items():
        write(tmp_path / name, ["", *records, HEADER], header=f"\n{HEADER}")
    (tmp_path / "empty.csv").touch()
    with settings(
        spark, SMALL_SPLITS | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        rows = read_flight_csv(spark, str(tmp_path)).collect()
    expected = [(name, text) for name, records in files.items() for text in records]
    assert sorted((row.path.rpartition("/")[2], row.record) for row in rows) == sorted(
        expected
    )
    assert max(df.count() for df in pinned_tables) < 100


def test_headers_in_schema_order_skip_lookup_join(spark, tmp_path, pinned_tables):
    records = [record(1), record(1), record(2, carrier="")]
    for name in ("a.csv", "b.csv"):
        write(tmp_path / name, records, HEADER.replace("dist", "Länge's"))
    result_df = read_flight_csv(spark, str(tmp_path))
    assert "Join" not in get_executed_plan(result_df) and len(pinned_tables) == 3
    assert (
        sorted(row.status for row in result_df.collect())
        == ["accepted"] * 4 + ["incomplete"] * 2
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    values = {name: str(index) for index, name in enumerate(FLIGHT_FIELDS)}
    names = sorted(FLIGHT_FIELDS)
    schema_order_line = ",".join(values.values())
    reordered_line = ",".join(map(values.get, names))
    write(
        tmp_path / "sorted.csv",
        [reordered_line],
        "﻿" + ",".join(f'"{n.title()}"' for n in names),
    )
    write(
        tmp_path / "alias.csv",
        [reordered_line],
        ",".join(names).replace("dist", "Miles"),
    )
    write(
        tmp_path / "short.csv",
        [schema_order_line],
        HEADER.replace("day_of_", "d").replace("_id", "Id"),
    )
    result_df = read_flight_csv(spark, str(tmp_path), {"miles": "dist"}).select(
        *FLIGHT_FIELDS
    )
    assert [list(map(str, row)) for row in result_df.collect()] == [
        list(values.values())
    ] * 3
    with pytest.raises(SchemaError, match="alias.csv"):
        read_flight_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "header", ["carrier,colour", record(1, carrier="AA"), f'"{HEADER}']
)
def test_rejects_files_with_invalid_header(spark, tmp_path, header):
    write(tmp_path / "other.csv", [record(2)], header)
    with pytest.raises(SchemaError, match="other.csv"):
        read_flight_csv(spark, str(tmp_path))


def test_network_job_rejects_missing_columns(spark, tmp_path):
    missing_column_df = create_local_df(spark, [], SCHEMAS["flights"]).drop("dist")
    with pytest.raises(SchemaError, match="dist"):
        flight_jobs.run_flight_network(missing_column_df, str(tmp_path))


def test_partitioned_table_samples_have_expected_sizes_and_are_path_independent(
    spark, tmp_path
):
    df = spark.range(93_000, numPartitions=1).selectExpr(
        "int(id % 31) AS day_of_month",
        "string(id DIV 31 % 24) AS carrier",
        "int(id) AS flight_num",
    )
    df.write.partitionBy("day_of_month").parquet(f"{tmp_path}/here/flights.parquet")
    for seed in range(5):
        sample = flights.flight_sample_fraction(
            spark, f"{tmp_path}/here", seed
        ).toPandas()
        sample = sample[sample.fraction == 0.01]
        for column, num_groups in (
            ("fraction", 1),
            ("day_of_month", 31),
            ("carrier", 24),
        ):
            sizes = sample[column].value_counts()
            mean = 930 / num_groups
            assert (
                len(sizes) == num_groups
                and (abs(sizes - mean) <= 5 * math.sqrt(mean) + 3).all()
            )
    (tmp_path / "over there").symlink_to(tmp_path / "here")
    symlink_sample = flights.flight_sample_fraction(
        spark, f"{tmp_path}/over there", seed
    ).toPandas()
    assert set(symlink_sample[symlink_sample.fraction == 0.01].flight_num) == set(
        sample.flight_num
    )
