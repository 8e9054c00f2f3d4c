"""Tests for the secret scanner on hand-written examples, held-out findings and custom labels.

All credentials in this file are fake.
"""

import hashlib
import re

import numpy as np
import pytest

from tablelearn.llm import queries
from tablelearn.llm.secret_candidates import FeatureExtractor, Finding, find_candidates
from tablelearn.llm.secret_scan import (
    MASK,
    build_corpus_dictionary,
    fit_scanner,
    fit_default_scanner,
)
from tablelearn.llm.starter_findings import FINDING_SCHEMA, generate_synthetic_findings
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import documents, sort_rows, prose

HEX = hashlib.sha1(b"made up").hexdigest()
RANDOM_TOKEN = "q7Zr2LkX9vTb4NwE8sYh1MdC6gUa3PjF5oRi"
PEM_BOUNDARY = "-----{} RSA PRIVATE KEY-----"

SECRETS = [
    ('token = "{}"', HEX),
    ("export SERVICE_SECRET_ACCESS_KEY={}", RANDOM_TOKEN),
    ('{{"apiKey": "{}"}}', RANDOM_TOKEN[:24]),
    ("Authorization: Bearer {}", RANDOM_TOKEN),
    ("it was {} all along", "ghp_" + RANDOM_TOKEN),
    ("password: {}", "vR8!kq2#Lz0p"),
    ("postgres://admin:{}@db.example/shop", "x9$Kd2!mQ7zz"),
    (
        "{}",
        "\n".join(
            [PEM_BOUNDARY.format("BEGIN"), RANDOM_TOKEN * 2, PEM_BOUNDARY.format("END")]
        ),
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX}",
    f'sha1 = "{HEX}"',
    "request_id=3f2b8c1e-9a4d-4e6f-b1c7-5d8e2a9f0b3c",
    'api_key = "YOUR_API_KEY_HERE"',
    'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
    f'token = "{MASK}"',
    "call getUserAccountManagerList first",
    "order 4716290385561024 or 0049-555-0134-7782",
    "see docs/user_guide/first_steps_2",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_default_scanner(documents(spark, [prose(0, 3000)]))


def scan(spark, scanner, texts, paths=None):
    rows = zip(range(len(texts)), texts, paths or [None] * len(texts), strict=True)
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    results = sorted(
        scanner.scan(support.add_conflicting_columns(docs, "secrets")).collect()
    )
    support.assert_conflicting_columns_preserved(results, 3)
    return results


def test_masks_secrets_after_long_unicode_prefix(spark, scanner):
    prefix = f"é😀 {prose(1, 20_000)}\n"
    results = scan(
        spark,
        scanner,
        [f"{prefix}{template.format(value)} end" for template, value in SECRETS],
    )
    assert [row.masked_text[len(prefix) :] for row in results] == [
        f"{template.format(MASK)} end" for template, _ in SECRETS
    ]
    values = [row.text[start:stop] for row in results for start, stop, _ in row.secrets]
    assert values == [value for _, value in SECRETS]


def test_non_secret_candidates_are_not_masked(spark, scanner):
    results = scan(spark, scanner, NON_SECRETS)
    assert [row.masked_text for row in results] == NON_SECRETS
    assert all(row.n_candidates for row in results)


def test_masks_every_occurrence_of_secret_in_document(spark, scanner):
    (row,) = scan(spark, scanner, [f'commit {HEX} has secret = "{HEX}"'])
    assert row.masked_text == f'commit {MASK} has secret = "{MASK}"'


def test_precision_and_recall_on_held_out_findings(spark, scanner):
    held_out = generate_synthetic_findings(
        spark, prose(5, 500).split(), examples=2000, seed=1
    ).collect()
    features = np.array(
        [scanner.describer.features(Finding(*row[:4])) for row in held_out]
    )
    predictions = scanner.forest.probabilities(features) >= 0.5
    labels = np.array([row.is_secret for row in held_out])
    assert labels[predictions].mean() > 0.97 and predictions[labels].mean() > 0.97


def test_learns_paths_and_keywords_from_custom_labels(spark):
    def make_token(seed):
        return hashlib.sha1(bytes(seed)).hexdigest()

    cases = [
        (path, keyword)
        for path in ("live/app", "sandbox/app")
        for keyword in ("geheim", "summe")
    ]
    rows = [
        (path, f"{keyword} ", make_token(i), None, (path, keyword) == cases[0])
        for i, (path, keyword) in enumerate(cases * 60)
    ]
    rows += [(None, None, None, None, True), ("live", "", "unlabelled", "", None)]
    scanner = fit_scanner(create_local_df(spark, rows, FINDING_SCHEMA), [], depth=5)
    texts = [f"{keyword} {HEX}" for _, keyword in cases]
    paths = [path for path, _ in cases]
    assert [len(row.secrets) for row in scan(spark, scanner, texts, paths)] == [
        1,
        0,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="both"):
        fit_scanner(create_local_df(spark, rows[:1], FINDING_SCHEMA), [])


def test_length_transition_and_coverage_features():
    extractor = FeatureExtractor(frozenset(["user", "name"]), {})
    features = extractor.features(Finding("", "", "userName42", ""))
    assert (features[0], features[1], features[9]) == (10, 0.3, 0.8)


def test_dictionary_contains_most_frequent_ascii_alphabetic_words(spark):
    docs = documents(
        spark, ["Cat cat a a a r2d2 r2d2 née née", "dog bee CAT dog", None]
    )
    assert build_corpus_dictionary(docs, size=2) == ["cat", "dog"]


@pytest.mark.parametrize(
    "piece", ["a", "a1", "=", ": a", '="', "://a:", "= ", "." + "a1" * 8]
)
def test_scans_adversarial_input_in_linear_time(piece):
    assert len(list(find_candidates(piece * 100_000 + "é", ""))) <= 100_000


@pytest.mark.parametrize("folder", ["small_tables", "odd_corpus", "empty_corpus"])
def test_masks_only_injected_secrets_in_corpus(spark, request, folder):
    folder = request.getfixturevalue(folder)
    secret_pattern = re.compile(r'(?<=token = ")[0-9a-f]{40}(?=")', re.IGNORECASE)
    rows = support.read_rows(folder, "documents")
    expected = [
        (row["doc_id"], row["text"] and secret_pattern.sub(MASK, row["text"]))
        for row in rows
    ]
    actual = (
        queries.masked_secrets(spark, folder).select("doc_id", "masked_text").collect()
    )
    assert sort_rows(actual) == sort_rows(expected)
