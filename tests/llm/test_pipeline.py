"""Tests for the corpus pipeline, stage by stage and end to end."""

import hashlib
import threading
from collections import Counter

import pytest

import corpus_pipeline
from tablelearn.llm import queries
from tablelearn.llm.secret_scan import MASK
from tablelearn.runtime.scratch import checkpoint_table
from tests.llm import support
from tests.llm.support import sort_rows, prose
from tests.test_executor_loss import simulate_executor_loss

# Fake credential, used only for testing.
SECRET = hashlib.sha1(b"made up").hexdigest()


def test_each_stage_produces_expected_output(spark, tmp_path):
    text_with_secret = f'{prose(20, 80)} token = "{SECRET}" {prose(21, 80)}'
    rows = [(50, text_with_secret, "a", "leaks"), (51, prose(22, 99).upper(), "a", "")]
    folder = support.write_documents(
        tmp_path, support.make_edge_case_documents() + rows
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = support.add_conflicting_columns(
        docs, "kept", "fingerprint", "secrets", "size", "token_ids"
    )
    schema = docs.schema.simpleString()
    stage_outputs = []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == schema
        docs = checkpoint_table(run_stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(10, 18), 16, 11, None, 50]
    )
    expected_ids = [10, 11, 11, 12, 14, 15, 16, 17, None, 50]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected_ids)
    texts = [row.text.replace(SECRET, MASK) for row in deduplicated]
    assert sorted((row.text, row.n_chars) for row in masked) == sorted(
        (t, len(t)) for t in texts
    )
    row_counts = Counter(mixed)
    assert set(row_counts) <= set(masked) and max(row_counts.values()) == 3
    support.assert_conflicting_columns_preserved(mixed, 5)
    tokens = {rank: token for token, rank in queries.load_production_ranks().items()}
    decoded = [
        (row.doc_id, b"".join(map(tokens.get, row.token_ids)).decode())
        for row in encoded
    ]
    assert sort_rows(decoded) == sort_rows(row[:2] for row in mixed)
    assert all(row.round_trips for row in encoded)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.repeated_passages])
def test_executor_loss_does_not_change_result(spark, tiny_tables, job):
    expected = sort_rows(job(spark, tiny_tables).collect())
    finished = threading.Event()

    def inject_executor_failures():
        for delay in (0.7, 0.7, 1, 2, 3, 3, 3):
            if not finished.wait(delay):
                simulate_executor_loss(spark)

    fault_injector = threading.Thread(target=inject_executor_failures)
    fault_injector.start()
    try:
        assert sort_rows(job(spark, tiny_tables).collect()) == expected != []
    finally:
        finished.set()
        fault_injector.join()
