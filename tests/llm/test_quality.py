"""Tests for document quality metrics, filtering decisions and rule cascade ordering."""

from pyspark.sql import functions as F

from tablelearn.llm import quality, queries, queries_sql
from tablelearn.llm.quality import RuleProfile
from tests.llm import support
from tests.llm.support import documents, prose
from tests.support import assert_same_rows, get_executed_plan


def test_quality_results_match_sql(spark, corpus):
    actual = queries.quality_results(spark, corpus).toArrow().to_pylist()
    assert_same_rows(
        actual, support.query_documents(queries_sql.QUALITY_RESULTS_SQL, corpus)
    )


def test_metrics_match_hand_computed_values(spark):
    phrase = "a b c d e f g h"
    texts = [
        None,
        f"{phrase} x\n{phrase}\n \n \n{phrase}",
        "é#  <😀>",
        "z " * 8,
        "z " * 9,
    ]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = quality.apply_rule_cascade(
        documents(spark, texts), {}, metric_columns
    ).orderBy("doc_id")
    assert result_df.select(*metric_columns).collect() == [
        (0, 0, 0, 0, 0),
        (25, 25, 0, 1, 24),
        (2, 5, 3, 0, 0),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
    ]


def test_each_rule_rejects_matching_document(spark):
    clean_text = prose(0, 60)
    text_by_rule = {
        None: clean_text,
        "too_short": prose(0, 19),
        "repeated_phrases": f"{clean_text} {prose(0, 20)}",
        "repeated_lines": "".join(
            f"{prose(seed, 3)}\nhome\nnext\n" for seed in range(12)
        ),
        "stuttering": " ".join(f"{word} {word} {word}" for word in clean_text.split()),
        "symbols": clean_text.replace(" ", "# "),
        "odd_word_length": clean_text.replace(" ", "abcdefghijklmnop "),
        "mostly_capitals": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1050))),
    }
    result_df = quality.apply_rule_cascade(
        documents(spark, list(text_by_rule.values())), quality.RULES
    )
    assert [row.rejected_by for row in result_df.orderBy("doc_id").collect()] == list(
        text_by_rule
    )


def test_filter_agrees_with_quality_labels(spark, small_tables):
    labels_df = spark.read.parquet(f"{small_tables}/labels.parquet")
    rows = (
        queries.quality_results(spark, small_tables).join(labels_df, "doc_id").collect()
    )
    good_kept = [row.kept for row in rows if row.quality == 1 and not row.base_failed]
    bad_kept = [row.kept for row in rows if row.quality == 0]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 100, "cheap": 10, "shadowed": 11, "idle": 1}
    profiles = [
        RuleProfile(
            n_docs,
            frozenset(rules),
            {name: n_docs * cost for name, cost in costs.items()},
        )
        for n_docs, rules in [
            (20, ["cheap", "shadowed", "slow"]),
            (30, ["slow"]),
            (50, []),
        ]
    ]
    assert quality.optimise_rule_order(profiles, list(costs)) == [
        "cheap",
        "slow",
        "idle",
        "shadowed",
    ]
    assert quality.optimise_rule_order([], list(costs)) == list(costs)


def test_profiling_measures_cost_and_selectivity(spark):
    rules = {
        "slow": lambda doc: (F.sha2(F.repeat(doc.text, 20_000), 512) > "")
        & (doc["n_words"] < 9),
        "fast": lambda doc: doc["n_words"] < 9,
    }
    docs = documents(
        spark, [prose(seed, 5 + 35 * (seed % 4 > 0)) for seed in range(100)]
    )
    profiles = quality.profile_rules(docs, rules, sample_rows=1000)
    assert {profile.rejected_by: profile.documents for profile in profiles} == {
        frozenset(): 75,
        frozenset(rules): 25,
    }
    assert quality.optimise_rule_order(profiles, list(rules)) == ["fast", "slow"]


def test_cascade_short_circuits_after_rejection(spark):
    rules = {
        "first": quality.RULES["too_short"],
        "fails": lambda doc: 1 / doc["n_words"] > 1,
    }
    result_df = quality.apply_rule_cascade(documents(spark, ["", prose(0, 30)]), rules)
    assert sorted(row.kept for row in result_df.collect()) == [False, True]


def test_filter_preserves_columns_without_python_udfs_or_shuffle(spark):
    docs = documents(spark, [None, prose(0, 30), prose(0, 30)], [1, None, None])
    docs = support.add_conflicting_columns(
        docs.checkpoint(), "kept", "rejected_by", "n_words"
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 2
    plan = get_executed_plan(filtered_df)
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
