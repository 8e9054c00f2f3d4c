"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm import bpe, queries
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import documents, sort_rows


@pytest.fixture(scope="module")
def ranks():
    return queries.load_production_ranks()


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_digests_match_tiktoken(spark, corpus, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for row in support.read_rows(corpus, "documents"):
        text = row["text"] or ""
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    actual = queries.token_round_trips(spark, corpus).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_round_trips_long_pre_tokens_and_unicode_scripts(spark, ranks):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("etaoinshr", k=40_000)),
        "a" * 20_001 + " " * 999 + "=" * 7777 + "\n" * 33 + "0" * 1001,
        "".join(f"{chr(code)}'s{chr(code)}  {chr(code)}1" for code in range(0x800)),
        "".join(
            f"{chr(code)}'s "
            for code in [*range(0x800, 0xD800), *range(0xE000, 0x34000)]
        ),
        "it's <|endoftext|> we'll　  go 日本語 😀😀",
    ]
    docs_df = support.add_conflicting_columns(
        documents(spark, texts), "token_ids", "DECODED"
    )
    rows = (
        bpe.with_decoded(bpe.with_token_ids(docs_df, ranks), ranks)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )
    assert [bytes(row.decoded).decode() for row in rows] == texts
    support.assert_conflicting_columns_preserved(rows, 2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    pieces=st.lists(st.text("ab", min_size=1, max_size=40), max_size=6),
)
def test_matches_tiktoken_for_arbitrary_merge_ranks(tokens, pieces):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoded = bpe.MergeTable(ranks).encode([piece.encode() for piece in pieces])
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoding(ranks, ".+").encode_ordinary, pieces)
    )


def test_rank_queue_pops_lowest_rank_across_levels():
    queue, popped = bpe.RankQueue(300_000), []
    queue.push(np.array([299_999, 64, 4096, 64, 0, 63]), np.arange(6))
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
        if rank == 4096:
            queue.push(np.array([5]), np.array([9]))
    assert popped == [
        (0, [4]),
        (63, [5]),
        (64, [1, 3]),
        (4096, [2]),
        (5, [9]),
        (299_999, [0]),
    ]


def test_decode_handles_null_empty_and_invalid_token_ids(spark, ranks):
    token_id_lists = [None, [], [ranks[b"\xff"]], [1, None], [-1], [len(ranks)]]
    df = create_local_df(
        spark, enumerate(token_id_lists), "place int, token_ids array<int>"
    )
    decoded = bpe.with_decoded(df, ranks).orderBy("place").toArrow()["decoded"]
    assert decoded.to_pylist() == [b"", b"", b"\xff", None, None, None]
