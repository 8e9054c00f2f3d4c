"""Parse GraphML exports into flat file, vertex and edge rows.

Spark's XML source cannot check that a whole file is well-formed or match elements by local name at
any depth, so each file is streamed through the standard library's parser inside a task: once to
validate it and collect its keys, and once to emit rows. No DOM is built, and only a file's vertices
stay in memory. Keys are scoped to their file, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, count
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.functions.text import TRIM_CHARS
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.scratch import checkpoint_table
from tablelearn.storage.files import list_input_files

ROW_TYPES = ("file", "vertex", "edge")
IS_COMPLETE_EDGE = "source_id IS NOT NULL AND target_id IS NOT NULL"

_ROW_SCHEMA = (
    "file_id bigint, part string, fault string, vertex_id string, listed boolean, edge_no int, "
    "edge_id string, source_id string, target_id string, "
    "properties array<struct<name: string, val: string>>"
)
_ROWS_PER_BATCH = 10_000
_PARSE_CHUNK_CHARS = 1 << 16


class GraphmlFolder:
    """A folder of GraphML files. ``listing`` is a DataFrame of ``(path, modified, is_empty)``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        scan_df = spark.read.format("binaryFile").load(folder)
        self._files = scan_df.selectExpr(
            _normalize_url("_metadata.file_path"), "modificationTime", "content"
        )
        # The scan skips zero-byte files, so list the paths separately to include them.
        paths_df = list_input_files(scan_df).selectExpr(_normalize_url("url"))
        self.listing = checkpoint_table(
            paths_df.join(self._files.drop("content"), "path", "left").selectExpr(
                "path",
                "coalesce(unix_micros(modificationTime), 0) AS modified",
                "modificationTime IS NULL AS is_empty",
            )
        )

    def new_files(
        self, known_df: DataFrame | None = None, on: Sequence[str] = ("path",)
    ) -> DataFrame:
        """Return the listed files with no match in ``known_df``, each with a new ``file_id``.

        Ids continue from the largest known id, in order of modification time.
        """
        new_df, last_id = self.listing, 0
        if known_df is not None:
            new_df = new_df.join(known_df.select(*on), list(on), "left_anti")
            last_id = known_df.selectExpr("max(file_id)").first()[0] or 0
        numbered_df = with_running_totals(new_df, [], ["modified", "path"], files="1L")
        return numbered_df.selectExpr(
            *self.listing.columns, f"running_files + {last_id}L AS file_id"
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Return ``(file_id, path, xml_text)`` for listed files that have been assigned ids.

        The content stays binary so that the parser can honour each file's declared encoding.
        """
        id_lookup = LookupTable.of(files_df.select("file_id", "path", "is_empty"))
        non_empty_files_df = id_lookup.join(self._files, ["path"], "inner")
        empty_files_df = id_lookup.table.where("is_empty").selectExpr(
            "file_id", "path", "X''"
        )
        return non_empty_files_df.selectExpr(
            "file_id", "path", "content AS xml_text"
        ).union(empty_files_df)


def parse_graphml(
    files_df: DataFrame, row_types: Sequence[str] = ROW_TYPES, properties: bool = True
) -> DataFrame:
    """Parse ``(file_id, xml_text)``, with string or binary content, into three types of row.

    A ``file`` row holds the parse error, if any, in ``fault``. Each valid file has one ``vertex``
    row per distinct node id or edge endpoint, and one ``edge`` row per edge element. Request only
    the ``row_types`` you need, and disable ``properties`` if they are unused.
    """
    schema = StructType.fromDDL(_ROW_SCHEMA).add(
        "xml_text", files_df.schema["xml_text"].dataType
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for file_id, text in zip(*batch.columns, strict=True)
                for row in parse_file_rows(
                    file_id.as_py(), text.as_py(), row_types, properties
                )
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return files_df.select("file_id", "xml_text").mapInArrow(parse_batches, schema)


def extract_vertices(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file and vertex. ``listed`` marks those with a node element there."""
    return parsed_df.where("part = 'vertex'").select(
        "file_id", "vertex_id", "listed", "properties"
    )


def extract_edges(parsed_df: DataFrame) -> DataFrame:
    """Return edges with both endpoints. ``edge_no`` is the index among the file's edge elements."""
    return parsed_df.where(IS_COMPLETE_EDGE).select(
        "file_id", "edge_no", "edge_id", "source_id", "target_id", "properties"
    )


def extract_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return ``(file_id, fault, xml_text)`` for malformed, non-GraphML or DOCTYPE files."""
    return parsed_df.where("part = 'file' AND fault IS NOT NULL").select(
        "file_id", "fault", "xml_text"
    )


def parse_file_rows(
    file_id: int,
    text: str | bytes | None,
    row_types: Sequence[str] = ROW_TYPES,
    properties: bool = True,
) -> Iterator[dict]:
    """Yield the :func:`parse_graphml` rows for a single file."""
    try:
        key_names, parse_error = _parse_key_names(text or ""), None
    except (expat.ExpatError, ValueError, LookupError) as error:
        key_names, parse_error = {}, str(error)
    make_row = partial(dict, file_id=file_id)
    if "file" in row_types:
        yield make_row(
            part="file", fault=parse_error, xml_text=text if parse_error else None
        )
    if parse_error:
        return
    handler = _GraphHandler(key_names if properties else {})
    for _ in _parse_in_chunks(text, handler.start, handler.end, handler.characters):
        if "edge" in row_types:
            for edge, props in handler.finished_edges:
                yield make_row(part="edge", **edge, properties=sorted(props.items()))
        handler.finished_edges.clear()
    if "vertex" in row_types:
        for vertex_id, props in handler.vertices.items():
            sorted_props = sorted(props.items()) if props else []
            yield make_row(
                part="vertex",
                vertex_id=vertex_id,
                listed=props is not None,
                properties=sorted_props,
            )


def _normalize_url(url: str) -> str:
    """Build SQL that normalizes a file URL, since Spark formats an empty host in two ways."""
    return f"replace({url}, ':///', ':/') AS path"


def _parse_in_chunks(
    text: str | bytes,
    on_start: Callable,
    on_end: Callable | None = None,
    on_characters: Callable | None = None,
) -> Iterator[None]:
    """Parse XML incrementally with the given handlers, yielding after each chunk."""

    def reject_doctype(*declaration: object) -> None:
        raise ValueError("the file has a DOCTYPE")

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    # Abort before any entity declared in a DOCTYPE can be expanded.
    parser.StartDoctypeDeclHandler = reject_doctype
    parser.StartElementHandler, parser.EndElementHandler = on_start, on_end
    parser.CharacterDataHandler = on_characters
    for offset in range(0, len(text) + 1, _PARSE_CHUNK_CHARS):
        stop = offset + _PARSE_CHUNK_CHARS
        parser.Parse(text[offset:stop], stop > len(text))
        yield


def _parse_key_names(text: str | bytes) -> dict[str, str | None]:
    """Map each key id to its property name, raising an error if any part of the file is invalid."""
    key_names, element_counter = {}, count()

    def on_start(tag: str, attributes: dict[str, str]) -> None:
        local_name = tag.rpartition("}")[2]
        if next(element_counter) == 0 and local_name != "graphml":
            raise ValueError(f"the root element is {local_name}")
        if local_name == "key" and "id" in attributes:
            key_names[attributes["id"]] = attributes.get("attr.name")

    for _ in _parse_in_chunks(text, on_start):
        pass
    return key_names


class _GraphHandler:
    """XML event handler that collects ``vertices`` and emits each edge when its element closes.

    Each vertex maps to its properties, or to ``None`` if seen only as an edge endpoint so far.
    """

    def __init__(self, key_names: dict[str, str | None]) -> None:
        self.vertices: dict[str, dict[str, str] | None] = {}
        self.finished_edges: list[tuple[dict, dict[str, str]]] = []
        self._names = key_names
        self._edge_numbers = count()
        # Stack of open elements: (properties set by its data children, callback to run on close).
        self._open: list[tuple[dict[str, str] | None, Callable[[], None] | None]] = [
            (None, None)
        ]
        self._open_values: list[list[str]] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        local_name = tag.rpartition("}")[2]
        parent_props = self._open[-1][0]
        props = None
        on_close = None
        if local_name == "data" and parent_props is not None:
            if (key := self._names.get(attributes.get("key"))) is not None:
                self._open_values.append([])
                on_close = partial(self._set_value, parent_props, key)
        elif local_name == "node" and "id" in attributes:
            props = self.vertices.get(attributes["id"])
            if props is None:
                props = self.vertices[attributes["id"]] = {}
        elif local_name == "edge":
            props = {}
            on_close = partial(
                self.finished_edges.append, (self._edge(attributes), props)
            )
        self._open.append((props, on_close))

    def end(self, tag: str) -> None:
        if on_close := self._open.pop()[1]:
            on_close()

    def characters(self, text: str) -> None:
        for buffer in self._open_values:
            buffer.append(text)

    def _set_value(self, props: dict[str, str], key: str) -> None:
        props[key] = "".join(self._open_values.pop()).strip(TRIM_CHARS)

    def _edge(self, attributes: dict[str, str]) -> dict:
        source = attributes.get("source")
        target = attributes.get("target")
        if source is not None and target is not None:
            self.vertices.setdefault(source)
            self.vertices.setdefault(target)
        return {
            "edge_no": next(self._edge_numbers),
            "edge_id": attributes.get("id"),
            "source_id": source,
            "target_id": target,
        }
