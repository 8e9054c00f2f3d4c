"""Tests for the GraphML jobs against an independent reference parser."""

import os
from collections import Counter, defaultdict

import pytest

from tablelearn import cli
from tablelearn.plans import payments
from tablelearn.sources.tables import read_table
from tablelearn.storage import versions
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def read_exports(data_dir):
    """Return parsed exports by file ID, oldest first, with ``None`` for invalid files."""
    files = run_sql(
        "SELECT * FROM graphml_files ORDER BY file_id", data_dir
    ).to_pylist()
    return {
        file["file_id"]: brute_force.read_graphml(file["xml_text"]) for file in files
    }


def read_valid_exports(data_dir):
    return [
        (file_id, *export)
        for file_id, export in read_exports(data_dir).items()
        if export
    ]


def filter_complete_edges(edges):
    return [edge for edge in edges if None not in edge[1:3]]


def get_vertex_ids(nodes, edges):
    return {
        *nodes,
        *(endpoint for edge in filter_complete_edges(edges) for endpoint in edge[1:3]),
    }


def get_expected_vertices(data_dir):
    files_by_vertex = defaultdict(list)
    properties = defaultdict(dict)
    for file_id, nodes, _ in read_valid_exports(data_dir):
        for vertex, values in nodes.items():
            files_by_vertex[vertex].append(file_id)
            properties[vertex] |= values
    return [
        (v, files[0], files[-1], sorted(properties[v].items()))
        for v, files in files_by_vertex.items()
    ]


def fail_to_publish(*arguments):
    raise OSError("stopped just before publishing")


def test_vertices_match_reference_parser(spark, tables):
    expected = [
        (file_id, vertex, vertex in nodes, sorted(nodes.get(vertex, {}).items()))
        for file_id, nodes, edges in read_valid_exports(tables)
        for vertex in get_vertex_ids(nodes, edges)
    ]
    assert_same_rows(payments.graphml_vertices(spark, tables).collect(), expected)


def test_edges_match_reference_parser(spark, tables):
    expected = [
        (file_id, edge_index, *edge[:3], sorted(edge[3].items()))
        for file_id, _, edges in read_valid_exports(tables)
        for edge_index, edge in enumerate(edges)
        if filter_complete_edges([edge])
    ]
    assert_same_rows(payments.graphml_edges(spark, tables).collect(), expected)


def test_load_reports_counts_for_every_file(spark, tables):
    expected = []
    for file_id, export in read_exports(tables).items():
        nodes, edges = export or ({}, [])
        num_vertices, valid_edges = len(
            get_vertex_ids(nodes, edges)
        ), filter_complete_edges(edges)
        counts = (
            num_vertices,
            num_vertices - len(nodes),
            len(valid_edges),
            len(edges) - len(valid_edges),
        )
        property_counts = sum(map(len, nodes.values())), sum(
            len(edge[3]) for edge in valid_edges
        )
        expected.append((file_id, export is not None, *counts, *property_counts))
    assert_same_rows(payments.graphml_load_job(spark, tables).collect(), expected)


def test_rerun_after_failure_loads_each_file_exactly_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    files = read_table(spark, odd_tables, "graphml_files")
    output_dir = str(tmp_path)
    payments.run_graphml_load(files.where("file_id IN (-2, 3)"), output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(versions, "write_text", fail_to_publish)
        payments.run_graphml_load(files, output_dir)
    assert payments.run_graphml_load(files, output_dir).count() == files.count()
    loaded_edges = payments.read_loaded_table(spark, output_dir, "edges")
    assert_same_rows(
        loaded_edges.collect(), payments.graphml_edges(spark, odd_tables).collect()
    )
    quarantined = payments.read_loaded_table(spark, output_dir, "quarantine").select(
        "file_id", "xml_text"
    )
    assert_same_rows(quarantined.collect(), files.where("file_id < 2").collect())


def test_upsert_keeps_latest_value_of_each_property(spark, tables):
    assert_same_rows(
        payments.graphml_vertex_upsert(spark, tables).collect(),
        get_expected_vertices(tables),
    )


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, odd_tables, tmp_path, monkeypatch
):
    files = read_table(spark, odd_tables, "graphml_files")
    output_dir = str(tmp_path)
    older_df = files.where("file_id < 4")
    latest_df = files.where("file_id = 4")
    payments.merge_exports(latest_df, output_dir)
    before = payments.read_merged_vertices(spark, output_dir).collect()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(versions, "write_text", fail_to_publish)
        payments.merge_exports(older_df, output_dir)
    assert payments.read_merged_vertices(spark, output_dir).collect() == before
    payments.merge_exports(older_df, output_dir)
    payments.merge_exports(older_df, output_dir)
    assert_same_rows(
        payments.read_merged_vertices(spark, output_dir).collect(),
        get_expected_vertices(odd_tables),
    )


def test_later_batches_take_precedence_after_failure_or_rerun(
    spark, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"

    def write_batch(name, *towns, base_mtime=0):
        """Write a truncated GraphML file followed by one synthetic export per town."""
        template = (
            '<key id="t" attr.name="town"/><node id="a"><data key="t">{}</data></node>'
        )
        (tmp_path / name).mkdir(exist_ok=True)
        texts = [
            f"<{name}",
            *(f"<graphml>{template.format(town)}</graphml>" for town in towns),
        ]
        for index, text in enumerate(texts):
            (tmp_path / name / f"{index}.graphml").write_text(text)
            os.utime(
                tmp_path / name / f"{index}.graphml",
                (base_mtime + index, base_mtime + index),
            )

    def merge_batch(name):
        cli.main(["graphml-merge", f"{tmp_path}/{name}", output_dir])
        return payments.read_merged_vertices(spark, output_dir).collect()

    write_batch("first", "old1", "old2")
    assert merge_batch("first") == [("a", 2, 3, [("town", "old2")])]
    write_batch("second", "new")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(payments, "merge_exports", fail_to_publish)
        merge_batch("second")
    assert (
        merge_batch("second")
        == merge_batch("first")
        == [("a", 2, 5, [("town", "new")])]
    )
    quarantined = payments.read_merge_quarantine(spark, output_dir).select(
        "file_id", "xml_text"
    )
    assert sorted(quarantined.collect()) == [(1, b"<first"), (4, b"<second")]
    write_batch("second", "rewritten", base_mtime=10)
    assert merge_batch("second") == [("a", 2, 7, [("town", "rewritten")])]


def test_pagerank_matches_reference_within_tolerance(spark, tables):
    exports = read_valid_exports(tables)
    edge_counts = Counter(
        edge[1:3] for _, _, edges in exports for edge in filter_complete_edges(edges)
    )
    out_degree, in_degree = (
        Counter(pair[endpoint] for pair in edge_counts.elements())
        for endpoint in (0, 1)
    )
    ranks = {
        vertex: 0.15
        for _, nodes, edges in exports
        for vertex in get_vertex_ids(nodes, edges)
    }
    for _ in range(100):
        previous_ranks, ranks = ranks, dict.fromkeys(ranks, 0.15)
        for (source, target), count in edge_counts.items():
            ranks[target] += 0.85 * previous_ranks[source] * count / out_degree[source]

    rows = payments.graphml_pagerank(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(v, in_degree[v], out_degree[v]) for v in ranks]
    )
    assert {row.vertex_id: row.pagerank for row in rows} == pytest.approx(
        ranks, rel=0.01
    )
