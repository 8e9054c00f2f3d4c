"""Ingest and analyse a payment graph delivered as multiple GraphML exports.

A node id identifies the same vertex across exports, and a higher ``file_id`` means a newer export.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.graph import pagerank_until_convergence
from tablelearn.operators.lookup import LookupTable
from tablelearn.runtime.frames import spread, aggregate_by
from tablelearn.runtime.scratch import checkpoint_table, new_scratch_path
from tablelearn.runtime.session import bind_to_session, create_isolated_session
from tablelearn.runtime.threads import run_concurrently
from tablelearn.sources import graphml
from tablelearn.sources.tables import read_table
from tablelearn.storage.runs import list_finished_runs, job_run
from tablelearn.storage.tables import KeyedTable

_IS_VERTEX = "part = 'vertex'"
_FILE_COUNTS = {
    "accepted": "count(fault) = 0",
    "vertices": f"count_if({_IS_VERTEX})",
    "unlisted_vertices": "count_if(NOT listed)",
    "edges": f"count_if({graphml.IS_COMPLETE_EDGE})",
    "dropped_edges": f"count(edge_no) - count_if({graphml.IS_COMPLETE_EDGE})",
    "vertex_properties": f"sum(if({_IS_VERTEX}, size(properties), 0))",
    "edge_properties": f"sum(if({graphml.IS_COMPLETE_EDGE}, size(properties), 0))",
}

# Each property stores the ``file_id`` of its source export, so merges are order-independent.
_VERTEX_SCHEMA = (
    "vertex_id string, first_file_id bigint, last_file_id bigint, "
    "properties array<struct<name: string, val: string, file_id: bigint>>"
)
_QUARANTINE_SCHEMA = "file_id bigint, fault string, xml_text binary"
_LEDGER_SCHEMA = "path string, modified bigint, file_id bigint, is_merged boolean"
# Each row holds a whole export, so the default batch size of 4096 could exhaust executor memory.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


def run_graphml_load(files: DataFrame, output: str) -> DataFrame:
    """Incrementally load new files and return the manifest of all files loaded so far.

    Each run atomically appends ``vertices``, ``edges``, ``quarantine`` and the ``files`` manifest,
    so an interrupted job is safe to rerun. Read the tables with :func:`read_loaded_table`.
    """
    spark = files.sparkSession
    if (manifest := read_loaded_table(spark, output, "files")) is not None:
        new_file_ids = files.select("file_id").join(manifest, "file_id", "left_anti")
        files = LookupTable.of(new_file_ids).join(files, ["file_id"], "left_semi")
    with job_run(spark, output) as run:
        parsed = checkpoint_table(graphml.parse_graphml(files))
        counts = aggregate_by(parsed, ["file_id"], **_FILE_COUNTS)
        if "path" in files.columns:
            counts = counts.join(files.select("file_id", "path"), "file_id")
        run.write_soon("vertices", lambda: graphml.extract_vertices(parsed))
        run.write_soon("edges", lambda: graphml.extract_edges(parsed))
        run.write_soon("quarantine", lambda: graphml.extract_parse_errors(parsed))
        run.write("files", counts)
    return read_loaded_table(spark, output, "files")


def load_graphml_folder(
    spark: SparkSession, graphml_folder: str, output: str
) -> DataFrame:
    """Run :func:`run_graphml_load` on the files in a folder, identifying each file by its path."""
    source = graphml.GraphmlFolder(spark, graphml_folder)
    new_files = source.new_files(read_loaded_table(spark, output, "files"))
    return run_graphml_load(source.read(new_files), output)


def read_loaded_table(spark: SparkSession, output: str, table: str) -> DataFrame | None:
    """Read a :func:`run_graphml_load` table across all finished runs; ``None`` if there are none."""
    paths = [f"{run_path}/{table}" for run_path in list_finished_runs(spark, output)]
    return spark.read.parquet(*paths) if paths else None


def merge_exports(files: DataFrame, output: str) -> None:
    """Upsert the nodes of a batch of files into ``<output>/vertices`` and quarantine invalid files.

    Each property takes its value from the latest export that contains it. Merges are therefore
    idempotent and order-independent, and an interrupted batch is safe to retry.
    """
    spark = files.sparkSession
    parsed = checkpoint_table(graphml.parse_graphml(files, ["file", "vertex"]))
    vertices = (
        graphml.extract_vertices(parsed)
        .where("listed")
        .selectExpr(
            "vertex_id",
            "file_id AS first_file_id",
            "file_id AS last_file_id",
            "transform(properties, p -> struct(p.name AS name, p.val AS val, file_id)) AS properties",
        )
    )
    parse_errors = graphml.extract_parse_errors(parsed).withColumn(
        "xml_text", parsed.xml_text.cast("binary")
    )
    run_concurrently(
        spark,
        lambda: _get_vertex_table(spark, output).upsert(vertices),
        lambda: _get_quarantine_table(spark, output).upsert(parse_errors),
    )


def merge_graphml_folder(spark: SparkSession, graphml_folder: str, output: str) -> None:
    """Run :func:`merge_exports` on the files in a folder that have not been merged yet.

    A file is identified by its path and modification time, and is treated as newer than all files
    from earlier runs. Its id is persisted before the merge, so the id cannot be reassigned to
    another file if the run is interrupted.
    """
    key_columns = ["path", "modified"]
    ledger = KeyedTable(spark, f"{output}/merged_files", _LEDGER_SCHEMA, key_columns)
    source = graphml.GraphmlFolder(spark, graphml_folder)
    new_files = checkpoint_table(source.new_files(ledger.read(), on=key_columns))
    if not new_files.isEmpty():
        ledger.upsert(new_files.selectExpr("*", "false AS is_merged"))
    pending_files = checkpoint_table(
        source.listing.join(ledger.read().where("NOT is_merged"), key_columns)
    )
    if not pending_files.isEmpty():
        merge_exports(source.read(pending_files), output)
        ledger.upsert(
            pending_files.selectExpr(*key_columns, "file_id", "true AS is_merged")
        )


def read_merge_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the files rejected by :func:`merge_exports` as ``(file_id, fault, xml_text)``."""
    return _get_quarantine_table(spark, output).read()


def read_merged_vertices(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`merge_exports`, with one row per vertex."""
    properties_expr = (
        "transform(properties, p -> struct(p.name AS name, p.val AS val)) AS properties"
    )
    return (
        _get_vertex_table(spark, output)
        .read()
        .selectExpr("* EXCEPT (properties)", properties_expr)
    )


def graphml_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each export was accepted, with its vertex, edge and property counts."""
    return run_graphml_load(_files(spark, folder), new_scratch_path(spark, "payments"))


def graphml_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of each valid export, with their named properties."""
    return graphml.extract_vertices(
        graphml.parse_graphml(_files(spark, folder), ["vertex"])
    )


def graphml_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of each valid export, with their endpoints and named properties."""
    return graphml.extract_edges(graphml.parse_graphml(_files(spark, folder), ["edge"]))


def graphml_vertex_upsert(
    spark: SparkSession, folder: str, batches: int = 2
) -> DataFrame:
    """Merge all exports in the given number of batches, oldest first; return the vertex table."""
    output = new_scratch_path(spark, "vertices")
    files = read_table(spark, folder, "graphml_files")
    min_id, max_id = files.selectExpr(
        "coalesce(min(file_id), 0)", "coalesce(max(file_id), 0)"
    ).first()
    bounds = [
        min_id + (max_id + 1 - min_id) * batch // batches
        for batch in range(batches + 1)
    ]
    for start, stop in pairwise(bounds):
        merge_exports(
            _files(spark, folder, f"file_id >= {start} AND file_id < {stop}"), output
        )
    return read_merged_vertices(spark, output)


def graphml_pagerank(
    spark: SparkSession, folder: str, relative_error: float = 0.005
) -> DataFrame:
    """Return each vertex's degrees and converged PageRank in the graph of all valid exports."""
    parsed = checkpoint_table(
        graphml.parse_graphml(
            _files(spark, folder), ["vertex", "edge"], properties=False
        )
    )
    edges = graphml.extract_edges(parsed).selectExpr(
        "source_id AS src", "target_id AS dst"
    )
    vertices = graphml.extract_vertices(parsed).selectExpr("vertex_id AS id")
    return pagerank_until_convergence(
        edges, relative_error, vertices
    ).withColumnRenamed("id", "vertex_id")


def _files(spark: SparkSession, folder: str, condition: str = "true") -> DataFrame:
    """Read matching exports, using several splits per core to balance skewed file sizes."""
    scan = read_table(
        create_isolated_session(spark, _SMALL_BATCH_CONF), folder, "graphml_files"
    )
    files = bind_to_session(spark, scan).where(condition)
    return spread(files, "file_id", splits_per_core=4)


def _get_vertex_table(spark: SparkSession, output: str) -> KeyedTable:
    root = f"{output}/vertices"
    return KeyedTable(
        spark, root, _VERTEX_SCHEMA, ["vertex_id"], _merge_latest_properties
    )


def _get_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, ["file_id"])


def _merge_latest_properties(vertices: DataFrame) -> DataFrame:
    """Merge the rows of each vertex, keeping the latest value of each property.

    Map-side partial aggregation limits skew from vertices that appear in every export.
    """
    file_id_aggs = {
        "first_file_id": "min(first_file_id)",
        "last_file_id": "max(last_file_id)",
    }
    exploded = vertices.selectExpr(
        "vertex_id", *file_id_aggs, "inline_outer(properties)"
    )
    latest = aggregate_by(
        exploded,
        ["vertex_id", "name"],
        **file_id_aggs,
        val="max_by(val, file_id)",
        file_id="max(file_id)",
    )
    properties_expr = (
        "collect_list(struct(name, val, file_id)) FILTER (WHERE name IS NOT NULL)"
    )
    return aggregate_by(
        latest,
        ["vertex_id"],
        **file_id_aggs,
        properties=f"sort_array({properties_expr})",
    )
