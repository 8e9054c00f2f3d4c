"""Tests for SimHash fingerprints, the grid join and grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tablelearn.llm import queries, simhash
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import documents, sort_rows, prose
from tests.support import get_executed_plan


def reference_simhash(text):
    words = support.tokenize_lowercase(text)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark, corpus):
    rows = support.read_rows(corpus, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = support.compute_component_ids(ids, edges)
    expected = zip(
        ids, (f"{value:016x}" for value in fingerprints), component_ids, strict=True
    )
    assert sort_rows(queries.simhash_groups(spark, corpus).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(1, 2), (2, 2), (3, 2), (2, 4), (4, 8)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(3))]
    flippable_bits = [0, 1, 2, 3, 30, 31, 32, 61, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for centre in centres * 60
    }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    df = create_local_df(spark, zip(signed), "fingerprint bigint")
    actual = simhash.find_near_duplicate_pairs(df, distance, segment_bits).collect()
    pairs = combinations(signed, 2)
    assert set(actual) == {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_grid_join_reuses_shuffle_and_avoids_broadcast(spark):
    plan = get_executed_plan(
        simhash.find_near_duplicate_pairs(spark.range(50).toDF("fingerprint"))
    )
    assert "ReusedExchange" in plan and "Broadcast" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group(spark):
    original, unrelated = prose(1, 8000), prose(2, 50)
    edited = original + " postscript"
    assert (reference_simhash(original) ^ reference_simhash(edited)).bit_count() <= 2
    rows = [(5, edited), (None, original), (3, original), (3, original), (3, unrelated)]
    rows += [(None, prose(3, 50))] * 2 + [(8, None), (7, "")]
    ids, texts = zip(*rows, strict=True)
    docs = support.add_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "component_id"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    expected = [(3, original), (3, unrelated), (None, prose(3, 50)), (7, "")]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    support.assert_conflicting_columns_preserved(actual, 2)
    assert (
        len(re.findall("Exchange .*identity", get_executed_plan(deduplicated_df))) == 2
    )
