"""Test parsing text feeds and reading directories of text and GraphML files."""

import os
import random
import tracemalloc
from collections import Counter

import pytest

from tablelearn.plans import deposit, deposit_sql, feeds_sql, movies, movies_sql
from tablelearn.plans.feeds import numeric_examples, rejected_lines
from tablelearn.sources import feeds, graphml
from tablelearn.sources.delimited import NUMBER, TEXT, BadLineError, Feed
from tablelearn.sources.tables import read_table
from tablelearn.sources.text_files import read_lines
from tests import made_up_tables
from tests.made_up_tables import INVALID_NUMBERS, EDGE_CASE_NUMBERS
from tests.support import (
    JobOutput,
    assert_matches_sql,
    assert_same_rows,
    make_lines_df,
    get_executed_plan,
    run_sql,
    settings,
)

PAIR_FEED = Feed("pair", ",", {"name": TEXT, "amount": NUMBER})
# A synthetic bank call record in the older layout.
DEPOSIT_LINE = '30;"student";"single";unknown;no;1.5;no;no;"cellular";3;"oct";60;1;-1;0;"failure";"yes"'


def make_movie_line(url="u", flag="0"):
    return f"1|Title|||{url}|" + "0|" * 18 + flag


def test_parses_valid_number_formats_and_rejects_invalid_ones(spark):
    lines_df = make_lines_df(
        spark, [f"x,{value}" for value in EDGE_CASE_NUMBERS + INVALID_NUMBERS]
    )
    amounts = [
        str(row.amount)
        for row in PAIR_FEED.records(lines_df).orderBy("line_id").collect()
    ]
    assert amounts == ["0.0", "1.0", "0.5", "0.5", "10.0", "0.0", "7.0", "2.0"]
    assert [row.reason for row in PAIR_FEED.rejected(lines_df).collect()] == [
        "number"
    ] * len(INVALID_NUMBERS)


def test_rejection_reason_is_first_failed_check(spark):
    # These malformed lines are synthetic.
    expected = [
        (" \r", 1, "blank"),
        (make_movie_line("%", "2") + "|" * 100, 124, "field_count"),
        (make_movie_line("%", "2"), 24, "flag"),
        (make_movie_line("%4"), 24, "url"),
    ]
    rejected_df = feeds.MOVIE_FEED.rejected(
        make_lines_df(spark, [line for line, *_ in expected])
    )
    assert_same_rows(
        rejected_df.select("line", "field_count", "reason").collect(), expected
    )


def test_fuzzed_lines_are_either_parsed_or_rejected(spark, tiny_tables, tmp_path):
    # Simulate corruption by inserting, replacing or deleting one to three characters per line.
    rng = random.Random(1)

    def corrupt_line(line):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *' \t\r\n\0\x7f\x85"+-.eEdx%01,;|'])
            line = line[:position] + inserted + line[position + rng.randint(0, 1) :]
        return line

    tables = {}
    for feed in feeds.FEEDS:
        lines = run_sql(f"SELECT line FROM {feed.table}", tiny_tables)[
            "line"
        ].to_pylist()
        tables[feed.table] = list(
            enumerate(map(corrupt_line, rng.choices(lines, k=3000)))
        )
    data_dir = made_up_tables.write(tmp_path, **tables)

    assert_matches_sql(
        rejected_lines(spark, data_dir), feeds_sql.REJECTED_LINES, data_dir
    )
    assert_matches_sql(
        numeric_examples(spark, data_dir), feeds_sql.NUMERIC_EXAMPLES, data_dir
    )
    assert_matches_sql(
        deposit.deposit_ingest(spark, data_dir), deposit_sql.TYPED_CALLS, data_dir
    )
    assert_matches_sql(
        movies.movie_catalog_ingest(spark, data_dir), movies_sql.CATALOG, data_dir
    )


@pytest.mark.parametrize(
    "feed", [feeds.DEPOSIT_FEED, feeds.MOVIE_FEED], ids=lambda feed: feed.name
)
def test_single_scan_returns_records_and_rejected_lines(spark, odd_tables, feed):
    lines_df = read_table(spark, odd_tables, feed.table)
    checked_df = feed.checked(lines_df)
    rows = checked_df.collect()
    assert_same_rows(
        [row[:-1] for row in rows if not row.rejection],
        feed.records(lines_df).collect(),
    )
    assert_same_rows(
        [row[-1] for row in rows if row.rejection], feed.rejected(lines_df).collect()
    )
    assert get_executed_plan(checked_df).count("FileScan") == 1


def test_urls_are_decoded_once_regardless_of_length(spark):
    urls = {
        "a+b%20c": "a b c",
        "%2520": "%20",
        "%C3%B6%FF": "ö\ufffd",
        "%41b" * 50_000: "Ab" * 50_000,
    }
    records_df = feeds.MOVIE_FEED.records(
        make_lines_df(spark, map(make_movie_line, urls))
    )
    assert [row.url for row in records_df.orderBy("line_id").collect()] == list(
        urls.values()
    )


def test_parsing_avoids_python_udfs_and_shuffles(spark, tiny_tables):
    plan = get_executed_plan(
        feeds.DEPOSIT_FEED.records(read_table(spark, tiny_tables, "deposit_lines"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_strict_ingest_allows_headers_but_raises_on_malformed_lines(spark, tmp_path):
    clean_lines = ['"age";"job";"marital"', DEPOSIT_LINE]
    assert (
        deposit.run_deposit_ingest(
            make_lines_df(spark, clean_lines), str(tmp_path), strict=True
        ).count()
        == 1
    )
    dirty_df = make_lines_df(spark, [*clean_lines, DEPOSIT_LINE.replace("30", "?")])
    with pytest.raises(BadLineError, match="deposit line 3 is bad: number"):
        deposit.run_deposit_ingest(dirty_df, str(tmp_path), strict=True)
    deposit.run_deposit_ingest(dirty_df, str(tmp_path))
    quarantine_df = JobOutput(spark, tmp_path).table("calls/status=quarantined")
    assert quarantine_df.select("line_id", "rejection.reason").collect() == [
        (3, "number")
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_ids_are_sequential_across_files_for_any_split_size(
    spark, tmp_path, split_bytes
):
    lines = [f"line {number}\r" * (number % 3) for number in range(300)]
    (tmp_path / "b.txt").write_bytes("\n".join(lines[100:]).encode())
    (tmp_path / "a.txt").write_bytes("\n".join(lines[:100]).encode() + b"\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert sorted(read_lines(spark, str(tmp_path)).collect()) == list(
            enumerate(lines, start=1)
        )


def test_graphml_files_are_numbered_by_mtime_and_read_with_declared_encoding(
    spark, tmp_path
):
    template = '<?xml version="1.0" encoding="{}"?><graphml><node id="Zoë"/></graphml>'
    for mtime, encoding in enumerate(["utf-8", "iso-8859-1", "utf-16"]):
        (tmp_path / encoding).write_bytes(template.format(encoding).encode(encoding))
        os.utime(tmp_path / encoding, (mtime, mtime))
    folder = graphml.GraphmlFolder(spark, str(tmp_path))
    files_df = folder.read(folder.new_files())
    assert [os.path.basename(row.path) for row in sorted(files_df.collect())] == [
        "utf-8",
        "iso-8859-1",
        "utf-16",
    ]
    vertices_df = graphml.extract_vertices(graphml.parse_graphml(files_df))
    assert sorted(vertices_df.select("file_id", "vertex_id").collect()) == [
        (n, "Zoë") for n in (1, 2, 3)
    ]


def test_graphml_parser_streams_large_file_with_keys_declared_last():
    values = '<data key="k">a made-up value</data><data key="other">unnamed</data>'
    nodes = "".join(f'<node id="n{n}">{values}</node>' for n in range(10_000))
    edges = "".join(
        f'<edge source="n{n}" target="n0">{values}</edge>' for n in range(10_000)
    )
    text = f'<graphml><graph>{nodes}{edges}</graph><key id="k" attr.name="note"/></graphml>'
    tracemalloc.start()
    try:
        rows = graphml.parse_file_rows(1, text)
        row_counts = Counter((row["part"], *row.get("properties", ())) for row in rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    note = ("note", "a made-up value")
    assert row_counts == {
        ("file",): 1,
        ("vertex", note): 10_000,
        ("edge", note): 10_000,
    }
    assert peak_bytes < 3 * len(text)
    assert [bool(row["fault"]) for row in graphml.parse_file_rows(1, text[:-1])] == [
        True
    ]
