"""Tests that the class-based language model matches its formula and recovers known word classes."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm import exchange, packing, queries
from tablelearn.llm.class_model import ClassModel
from tablelearn.runtime.frames import create_local_df
from tablelearn.runtime.scratch import stage_table
from tests.llm import support
from tests.llm.support import documents
from tests.support import assert_same_rows, get_executed_plan

END = None
WORDS_BY_POS = {
    name: [f"{name}{i}" for i in range(12)] for name in ("det", "noun", "verb")
}


def tokens(text):
    return [*support.tokenize_lowercase(text), END]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    pattern = ["det", "noun", "verb", "det", "noun"]
    return [
        " ".join(rng.choice(WORDS_BY_POS[pos]) for pos in pattern) for _ in range(count)
    ]


def test_token_counts_and_unigram_baseline_match_reference(spark, corpus):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            tokens(text),
        )
        for doc_id, text, *_ in map(dict.values, support.read_rows(corpus, "documents"))
    ]
    counts = Counter(
        token
        for _, held_out, doc_tokens in rows
        if not held_out
        for token in doc_tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, held_out, doc_tokens in rows
    ]
    actual = queries.language_model_scores(spark, corpus).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_scores_match_formula_when_most_counts_are_joined(spark):
    train_texts = [
        *(support.prose(seed, 80) for seed in range(20)),
        *support.EDGE_CASE_TEXTS,
    ]
    model = ClassModel.fit(documents(spark, train_texts), classes=5, shipped_words=30)
    class_by_word = {row.word: row.word_class for row in model.word_classes().collect()}

    def get_class(token):
        if token is END:
            return 0
        if token in class_by_word:
            return class_by_word[token]
        return model.classes[model.lexicon.look_up(pa.array([token.encode()]))[0][0]]

    def get_class_bigrams(text):
        return pairwise(map(get_class, [END, *tokens(text)]))

    token_counts = Counter(token for text in train_texts for token in tokens(text))
    bigram_counts = Counter(
        bigram for text in train_texts for bigram in get_class_bigrams(text)
    )
    class_counts = Counter(map(get_class, token_counts.elements()))
    class_vocab_sizes = Counter(
        get_class(token) for token in token_counts if token is not END
    )

    def score(text):
        return sum(
            math.log10((bigram_counts[a, b] + 1) / (class_counts[a] + 6))
            + math.log10(
                (token_counts[token] + 1) / (class_counts[b] + class_vocab_sizes[b] + 1)
            )
            for token, (a, b) in zip(tokens(text), get_class_bigrams(text), strict=True)
        )

    texts = [*train_texts[15:], support.prose(99, 200), "wholly unseen"]
    docs_df = support.add_conflicting_columns(documents(spark, texts), "score")
    actual = sorted(model.score(docs_df, keep=["doc_id", "row", "a.b"]).collect())
    assert [row.score for row in actual] == pytest.approx(list(map(score, texts)))
    assert {row[1:3] for row in actual} == {("row", "a.b")}


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_handles_skew_on_rare_training_word(spark):
    train_df = documents(spark, [*generate_sentences(0, 50), "seldom"])
    model = ClassModel.fit(train_df, classes=2, shipped_words=5, max_sweeps=1)
    scores_df = model.score(documents(spark, ["seldom " * 300 + "unseen"] * 30))
    assert "_salt" in get_executed_plan(scores_df)
    assert [(row.n_tokens, row.n_known) for row in scores_df.collect()] == [
        (302, 301)
    ] * 30


def test_exchange_clustering_recovers_parts_of_speech_and_generalizes(spark):
    model = ClassModel.fit(
        documents(spark, generate_sentences(0, 600)), classes=3, max_sweeps=10
    )
    words_by_class = {}
    for row in model.word_classes().collect():
        words_by_class.setdefault(row.word_class, []).append(row.word)
    assert sorted(map(sorted, words_by_class.values())) == sorted(
        map(sorted, WORDS_BY_POS.values())
    )

    sentence = generate_sentences(1, 1)[0]
    texts = [sentence, " ".join(sorted(sentence.split()))]
    original, scrambled = sorted(model.score(documents(spark, texts)).collect())
    assert (
        original.score > original.unigram_score + 2
        and scrambled.score < original.unigram_score
    )
    assert original.perplexity == pytest.approx(10 ** (-original.score / 6))


def test_clusters_every_word_in_large_vocabulary_by_context(spark):
    # The synthetic words share a suffix, so only context distinguishes nouns from verbs.
    texts = [f"the noun{i}ing will verb{i}ing" for i in range(5000)] * 5
    model = ClassModel.fit(documents(spark, texts), classes=4, shipped_words=100)
    prefix_class_counts = Counter(
        (row.word[:4], row.word_class) for row in model.word_classes().collect()
    )
    assert sorted(prefix_class_counts.values()) == [1, 1, 5000, 5000]
    assert len({word_class for _, word_class in prefix_class_counts}) == 4

    texts = ["the noun999ing will verb999ing", "the verb999ing will noun999ing"]
    original, swapped = sorted(model.score(documents(spark, texts)).collect())
    assert original.score > swapped.score + 10


def test_model_trained_on_empty_corpus_can_score(spark):
    model = ClassModel.fit(documents(spark, []), classes=9)
    (row,) = model.score(documents(spark, ["a"])).collect()
    assert row[1:5] == (2, 0, 0, pytest.approx(-2))


def test_fit_is_invariant_to_shard_and_page_size_and_scoring_uses_one_map_in_arrow(
    spark, monkeypatch
):
    docs_df = documents(
        spark, [*(support.prose(seed, 200) for seed in range(20)), "la " * 3000]
    )
    monkeypatch.setattr(exchange, "_BLOCK", 256)
    baseline_model = ClassModel.fit(docs_df, classes=5, min_count=2, max_sweeps=1)
    assert get_executed_plan(baseline_model.score(docs_df)).count("MapInArrow") == 1

    monkeypatch.setattr(exchange, "_SHARD_TOKENS", 200)
    monkeypatch.setattr(exchange, "_PAGE_BITS", 9)
    sharded_model = ClassModel.fit(
        docs_df, classes=5, min_count=2, max_sweeps=1, shipped_words=10
    )
    assert np.array_equal(sharded_model.transitions, baseline_model.transitions)
    assert_same_rows(
        sharded_model.word_classes().collect(), baseline_model.word_classes().collect()
    )


def test_sweep_shuffles_one_row_per_shard_and_splits_hot_unit_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "_BLOCK", 256)
    monkeypatch.setattr(exchange, "_SHARD_TOKENS", 200)
    num_units = 16 * 256
    unit_ids = np.array(
        [*(unit for other in range(2, num_units) for unit in (1, other)), exchange.END]
    )
    counts_df = create_local_df(
        spark, enumerate(np.bincount(unit_ids)), "unit int, count bigint"
    )
    boundaries = exchange._compute_shard_boundaries(counts_df, num_units)
    bigrams_df = exchange._build_sharded_bigrams(
        spark.range(1), lambda _: unit_ids, boundaries, num_units.bit_length()
    )
    bigrams_df = stage_table(bigrams_df, "bigrams")
    shard_sizes = [
        packing.decompress_array(row.counts).sum() for row in bigrams_df.collect()
    ]
    assert sum(shard_sizes) == 2 * len(unit_ids) and max(shard_sizes) < 5 * 200

    blocks = [(part, packing.compress_array(np.ones(256))) for part in range(16)]
    assignments_df = create_local_df(spark, blocks, "part bigint, assigned binary")
    contexts_df = exchange._compute_shard_contexts(
        bigrams_df,
        assignments_df,
        exchange._broadcast_assignments(assignments_df),
        num_units,
        4,
    )
    assert contexts_df.count() == len(shard_sizes) <= len(unit_ids) // 200 + 16


@pytest.mark.parametrize("bits", [0, 7, 8, 14, 33, 62])
def test_integer_packing_round_trips(bits):
    values = np.array([1 << bits, 0, (1 << bits) - 1, 1, 1 << bits])
    offsets = np.array([0, 2, 5])
    assert np.array_equal(
        packing.decompress_array(packing.compress_array(values)), values
    )
    fixed_width = packing.pack_arrays(values, offsets)
    varints = packing.pack_varints(values, offsets)
    for start in (0, 1):
        expected = values[offsets[start] :]
        assert np.array_equal(
            packing.unpack_arrays(fixed_width[start:], values.dtype), expected
        )
        assert np.array_equal(packing.unpack_varints(varints[start:]), expected)
