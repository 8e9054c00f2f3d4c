"""Small test corpora and shared pure-Python helpers for computing expected results."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablelearn.runtime.frames import create_local_df

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that collide with the operators' internal columns, need quoting in SQL, or are duplicated.
CONFLICTING_COLUMNS = (
    "anchor cell column_0 column_1 count epochs id identity lot node root row rows shard "
    "source_key word a.b odd`name twice twice"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉÉ éé İ ß 日本語 😀 no break here \x1f \x00 \x85",
    "12345 !!! ...",
    "line\r\nline\r\nline\n\n \nline",
    "x" * 5000,
    "again " * 120,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").encode().lower().decode())


def prose(
    seed,
    num_words,
    syllables=("ta", "ri", "on", "me", "sul", "ka", "en", "do", "vi", "ar"),
):
    """Generate synthetic text. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df, *extra_names):
    """Add a literal column for each conflicting or extra name, with the name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names])
    )


def assert_conflicting_columns_preserved(rows, offset):
    assert all(
        list(row[offset : offset + len(CONFLICTING_COLUMNS)]) == CONFLICTING_COLUMNS
        for row in rows
    )


def write_documents(data_dir, rows):
    """Write ``(doc_id, text, lang, source)`` rows to Parquet and return the directory path."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or "")), strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def make_edge_case_documents():
    """Build edge-case document rows.

    Covers nulls in every column, duplicate IDs, rows and texts, shared passages and a long text.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        *(prose(seed, 150) for seed in (2, 3, 3, 4, 5, 6)),
    ]
    texts.append(f"{prose(7, 40)}\n{prose(2, 60)}\n{prose(8, 40)}")
    rows = [(i, text, "ab"[i % 2], f"s{i % 3}") for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-2],
        (None, prose(9, 90), None, None),
        (None, None, None, None),
        (11, prose(10, 90), "a", None),
    ]


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_documents(sql, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql).to_arrow_table().to_pylist()


def compute_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component, using repeated relabelling."""
    labels = list(range(len(ids)))
    for a, b in edges:
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {}
    for label, node_id in zip(labels, ids, strict=True):
        members.setdefault(label, []).extend([] if node_id is None else [node_id])
    return [min(members[label], default=None) for label in labels]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
