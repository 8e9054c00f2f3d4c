"""Tests for language identification on held-out documents, edge cases and saturated filters."""

import string
import zlib

import pytest

from tablelearn.llm import queries
from tablelearn.llm.language_id import fit_language_filters
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import documents, sort_rows, prose


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


def generate_language_text(language_index, seed, num_words):
    """Generate text in a synthetic language with its own syllables from the Cyrillic alphabet."""
    letters = [chr(0x430 + (5 * language_index + i * i) % 32) for i in range(7)]
    return prose(seed, num_words, [a + b for a in letters[:3] for b in letters[3:]])


def test_accuracy_on_held_out_documents(spark, small_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in support.read_rows(small_tables, "documents")
    }
    predictions = (
        queries.predicted_languages(spark, small_tables).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 0
    )


def test_assigns_holdout_fold_and_marks_texts_without_letters_undetermined(
    spark, corpus
):
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0,
            not any(map(str.isalpha, text or "")),
        )
        for doc_id, text, *_ in map(dict.values, support.read_rows(corpus, "documents"))
    ]
    predictions = queries.predicted_languages(spark, corpus).collect()
    actual = [(row.doc_id, row.held_out, row.lang_pred == "und") for row in predictions]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_supports_more_than_eight_languages_and_scores_full_text(spark):
    rows = [(generate_language_text(n, 0, 2000), f"l{n}") for n in range(11)]
    filters = fit_language_filters(
        make_labelled_df(spark, [*rows, (None, "l0"), (rows[1][0], None)])
    )
    texts = [
        f"{generate_language_text(10 - n, 1, 3000)} {generate_language_text(n, 2, 9000)}".upper()
        for n in range(11)
    ]
    docs_df = support.add_conflicting_columns(documents(spark, texts), "score")
    predictions = sorted(filters.identify(docs_df).collect())
    assert [row.lang_pred for row in predictions] == [lang for _, lang in rows]
    support.assert_conflicting_columns_preserved(predictions, 2)


def test_corrects_for_false_positives_in_saturated_filter(spark):
    seen_text = generate_language_text(1, 0, 300)
    unseen_text = prose(2, 2500, [*map(chr, range(0x4E00, 0x4F00))])
    rows = [(prose(0, 2000, string.ascii_lowercase), "crowded"), (seen_text, "sparse")]
    filters = fit_language_filters(make_labelled_df(spark, rows), slot_bits=13)
    assert filters.false_positive_rates[0] > 0.6 > 0.3 > filters.false_positive_rates[1]
    (row,) = filters.identify(
        documents(spark, [f"{seen_text} {seen_text} {unseen_text}"])
    ).collect()
    assert row.lang_pred == "sparse"
    assert row.score == pytest.approx(2 * len(seen_text) / len(row.text), abs=0.03)


def test_breaks_ties_by_training_size_then_name(spark):
    rows = [("same words", "a"), ("same words " * 2, "c"), ("same words " * 2, "b")]
    filters = fit_language_filters(make_labelled_df(spark, rows))
    predictions = sorted(filters.identify(documents(spark, ["qqq"])).collect())
    assert [(row.lang_pred, row.score) for row in predictions] == [("b", 0)]


def test_predicts_undetermined_without_usable_training_data(spark):
    filters = fit_language_filters(
        make_labelled_df(spark, [("words", None), ("123", "digits")])
    )
    assert filters.identify(documents(spark, ["words"])).first()[2:] == ("und", 0)


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_filters(
            make_labelled_df(spark, [("word", str(n)) for n in range(600)])
        )
