"""Tests for near-duplicate vector search against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm import pivot_index, queries
from tablelearn.llm.pivot_index import PivotIndexParams, find_near_duplicate_vectors
from tablelearn.runtime.frames import create_local_df
from tests.llm import support
from tests.llm.support import sort_rows


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def neighbours(rng, centres, cosine):
    """Return one random vector per centre with exactly the given cosine similarity to it."""
    noise = rng.normal(size=centres.shape)
    orthogonal = l2_normalize(
        noise - (noise * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosine * centres + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(2000, 64)))
    near = neighbours(rng, centres[:1000], 0.9001)
    far = neighbours(rng, centres[1000:], 0.8999)
    vectors = np.vstack([centres, near, far])
    groups_df = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate(vectors))
    ).orderBy("vec_id")
    actual = groups_df.toArrow()["n_links"].to_numpy()
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


@pytest.mark.parametrize("rows", [100_000, 10_000_000])
def test_recall_in_loose_cluster_with_large_table_pivots(
    spark, monkeypatch, record_property, rows
):
    rng = np.random.default_rng(2)
    rotation, _ = np.linalg.qr(rng.normal(size=(64, 64)))

    def embed_in_cluster(residuals):
        return (
            np.c_[
                np.full(len(residuals), math.sqrt(0.7)),
                math.sqrt(0.3) * l2_normalize(residuals),
            ]
            @ rotation
        )

    n_pivots = round(PivotIndexParams().pivots_per_root * math.sqrt(rows))
    sample_vectors = embed_in_cluster(rng.normal(size=(n_pivots, 63)))
    sample = {
        "vector": list(sample_vectors),
        "digest_high": range(n_pivots),
        "digest_low": range(n_pivots),
    }
    pivots = pivot_index._choose_pivots(
        spark.createDataFrame(pa.table(sample)),
        n_pivots,
        0.9,
        PivotIndexParams(pivots_per_root=n_pivots),
    )
    monkeypatch.setattr(pivot_index, "_choose_pivots", lambda *_: pivots)
    # Paired vectors share the cluster direction, which contributes 0.7 of their 0.9001 similarity.
    residuals = l2_normalize(rng.normal(size=(1000, 63)))
    vectors = embed_in_cluster(
        np.vstack([residuals, neighbours(rng, residuals, 0.2001 / 0.3)])
    )
    groups_df = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate(vectors))
    ).orderBy("vec_id")
    actual = groups_df.toArrow()["n_links"].to_numpy()
    expected = brute_force_adjacency(vectors).sum(axis=1)
    record_property("recall", actual.sum() / expected.sum())
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_family", [50, 5000])
def test_skewed_clusters_match_brute_force(spark, min_family):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(900, 32)))
    tight_cluster, loose_cluster, second_cluster = (
        neighbours(rng, np.tile(background[centre], (size, 1)), cosine)
        for centre, size, cosine in [(0, 500, 0.998), (0, 100, 0.975), (1, 100, 0.999)]
    )
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            second_cluster,
            background,
            *[tight_cluster[3]] * 200,
            7 * background[5:9],
        ]
    )
    params = PivotIndexParams(block_rows=400, min_family=min_family)
    actual = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate(vectors)), index=params
    ).collect()
    adjacency = brute_force_adjacency(vectors)
    component_ids = support.compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert sorted(actual) == list(
        zip(range(len(vectors)), adjacency.sum(axis=1), component_ids, strict=True)
    )


def test_large_cluster_is_counted_without_pairwise_comparison(spark):
    embedding_expr = (
        "transform(sequence(1, 16), place -> 1 + sin(id * place) / 20) AS embedding"
    )
    groups_df = find_near_duplicate_vectors(
        spark.range(100_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert groups_df.groupBy("n_links", "component_id").count().collect() == [
        (99_999, 0, 100_000)
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [5e-320, -0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    df = support.add_conflicting_columns(
        make_vectors_df(spark, rows), "vector", "n_links"
    )
    expected = [(20, 3, 20), (20, 3, 20), (21, 3, 20), (None, 3, 20), (None, 0, None)]
    expected += [
        (vec_id, 0, vec_id) for vec_id in (22, 23, *range(len(invalid_vectors)))
    ]
    assert sort_rows(find_near_duplicate_vectors(df).collect()) == sort_rows(expected)


def test_transitive_matches_form_one_component(spark):
    rows = [
        (9 - step, [math.cos(0.4 * step), math.sin(0.4 * step)]) for step in range(4)
    ]
    actual = find_near_duplicate_vectors(make_vectors_df(spark, rows)).collect()
    assert sorted(actual) == [(6, 1, 6), (7, 2, 6), (8, 2, 6), (9, 1, 6)]


def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_tables):
    groups_df = queries.embedding_groups(spark, empty_tables)
    assert groups_df.collect() == []
    assert groups_df.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
