"""Tests for repeated passage removal against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from tablelearn.llm import queries, queries_sql
from tablelearn.llm.substrings import remove_repeated_passages
from tests.llm import support
from tests.llm.support import documents, prose
from tests.support import assert_same_rows


def remove_repeated_ngrams(texts, width):
    docs = [support.words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(doc[i : i + width]) for i in range(len(doc) - width + 1)] for doc in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc, ngrams in zip(docs, ngrams_by_doc, strict=True):
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield [word for i, word in enumerate(doc) if i not in removed_positions]


def generate_overlapping_texts(seed):
    """Generate texts that mix random words, excerpts of shared passages and repeated phrases."""
    rng = random.Random(seed)
    passages = [prose(f"{seed}-{i}", 300).split() for i in range(12)]

    def random_segment():
        start = rng.randrange(300)
        phrase = prose(rng.random(), rng.randint(1, 4)).split()
        excerpt = rng.choice(passages)[start : start + rng.randint(1, 90)]
        random_words = prose(rng.random(), rng.randint(1, 40)).split()
        return rng.choice(
            [excerpt, passages[0][:50], random_words, phrase * rng.randint(1, 38)]
        )

    word_lists = (
        [word for _ in range(rng.randint(0, 4)) for word in random_segment()]
        for _ in range(120)
    )
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    return texts + texts[:5] + [texts[7]] * 3


def test_digests_match_sql(spark, corpus):
    actual = queries.repeated_passages(spark, corpus).toArrow().to_pylist()
    assert_same_rows(
        actual, support.query_documents(queries_sql.DEDUPLICATED_WORDS_SQL, corpus)
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes"),
    [(35, 1), (35, 6000), (35, 1 << 20), (9, 4000), (2, 4000), (1, 4000)],
)
def test_shard_size_does_not_change_result(spark, width, shard_bytes):
    texts = generate_overlapping_texts(width + shard_bytes)
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), width, shard_bytes
    )
    rows = sorted(deduplicated_df.collect())
    assert [support.words(row.kept_text) for row in rows] == list(
        remove_repeated_ngrams(texts, width)
    )
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.removed)
        for row in rows
    )


def test_reports_removed_ranges_and_preserves_whitespace_and_columns(spark):
    texts = ["start\ta b c\n\nend  here", "a b", "c a  b c", "xa b c", "a b C", None]
    docs = support.add_conflicting_columns(documents(spark, texts), "n_words")
    rows = sorted(remove_repeated_passages(docs, window_words=3).collect())
    assert [row[-4:] for row in rows] == [
        (6, 3, [(1, 4)], "start\tend  here"),
        (2, 0, [], "a b"),
        (4, 3, [(1, 4)], "c "),
        (3, 0, [], "xa b c"),
        (3, 0, [], "a b C"),
        (0, 0, [], ""),
    ]
    support.assert_conflicting_columns_preserved(rows, 2)


def test_removes_duplicate_passage_too_long_for_one_automaton(spark):
    body = " ".join(map("{:x}".format, range(450_000)))
    deduplicated_df = remove_repeated_passages(
        documents(spark, [f"first {body}", f"{body} last"])
    )
    actual = sorted(deduplicated_df.select("n_removed", "kept_text").collect())
    assert actual == [(450_000, "first "), (450_000, "last")]
