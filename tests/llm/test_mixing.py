"""Tests for water-filling against a reference implementation, and sampling accuracy and bias."""

from collections import Counter

import pytest

from tablelearn.llm import mixing, queries
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import sort_rows
from tests.support import assert_same_rows, get_executed_plan, settings


def water_fill(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = {}
    while weights:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [name for name in weights if level * weights[name] > 3 * sizes[name]]
        for name in over_cap or list(weights):
            targets[name] = float(min(level * weights.pop(name), 3 * sizes[name]))
    return targets


def make_documents_by_size(spark, **sizes_by_source):
    texts = [
        (source, "word " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    return create_local_df(spark, rows, "doc_id bigint, source string, text string")


def test_sizes_and_targets_match_reference(spark, corpus):
    rows = support.read_rows(corpus, "documents")
    rows = [
        (row["doc_id"], len(support.words(row["text"])), row["source"]) for row in rows
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = water_fill(sizes)
    actual = queries.source_mix(spark, corpus).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)


def test_sampled_word_counts_approximate_targets(spark, small_tables):
    totals_df = (
        queries.source_mix(spark, small_tables)
        .groupBy("source_size", "target")
        .sum("taken")
    )
    assert all(
        sampled == pytest.approx(target, rel=0.01)
        for _, target, sampled in totals_df.collect()
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs_df = make_documents_by_size(
        spark, a=[10], b=[80], c=[1] * 400, d=[1] * 410, e=[0], f=[100]
    )
    weights = mixing.named_weights({"f": 0}, default=1)
    plan_df = mixing.with_mix_plan(docs_df, weights).selectExpr(
        "source", "target", "size * copies AS taken"
    )
    assert sorted(plan_df.groupBy("source", "target").sum("taken").collect()) == [
        ("a", 30, 30),
        ("b", 240, 240),
        ("c", 365, 365),
        ("d", 365, 365),
        ("e", 0, 0),
        ("f", 0, 0),
    ]


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs_df = support.add_conflicting_columns(
        make_documents_by_size(spark, a=[3, 4], b=[5]), "size", "copies", "col"
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.cyclic_weights([1]), budget_share=9, max_epochs=2
    )
    assert mixed_df.columns == docs_df.columns
    assert sort_rows(mixed_df.collect()) == sort_rows(docs_df.collect() * 2)
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)


def test_sampling_is_seeded_unbiased_by_length_and_independent_of_partitioning(spark):
    def sample_doc_ids(docs_df, seed):
        mixed_df = mixing.mix_sources(
            docs_df, mixing.named_weights({"a": 1}), 0.3, seed=seed
        )
        return sorted(row.doc_id for row in mixed_df.collect())

    docs_df = make_documents_by_size(spark, a=[2] * 1000 + [200] * 1000)
    baseline_ids = sample_doc_ids(docs_df, seed=1)
    assert sum(doc_id < 1000 for doc_id in baseline_ids) == pytest.approx(300, abs=110)
    assert sum(doc_id >= 1000 for doc_id in baseline_ids) == pytest.approx(300, abs=5)
    assert sample_doc_ids(docs_df, seed=2) != baseline_ids
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sample_doc_ids(docs_df.repartition(5), seed=1) == baseline_ids


@pytest.mark.parametrize("share", [0.00002, 0.30011])
def test_large_source_totals_are_within_half_a_document_of_target(spark, share):
    docs_df = spark.range(600_000).selectExpr(
        "id AS doc_id", "id % 3 AS source", "'a b' AS text"
    )
    plan_df = mixing.with_mix_plan(docs_df, mixing.cyclic_weights([1, 2, 3]), share)
    totals = plan_df.groupBy("source", "target").sum("copies").collect()
    assert len(totals) == 3
    assert all(abs(2 * copies - target) <= 1 for _, target, copies in totals)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        mixing.cyclic_weights([1, -1])
