"""Tests for connected components against a pure-Python reference implementation."""

import random

import pytest

from tablelearn.llm.components import find_component_roots
from tablelearn.runtime.frames import create_local_df
from tests.llm.support import compute_component_ids


def assert_component_roots(spark, num_nodes, edges):
    expected = compute_component_ids(range(num_nodes), edges)
    actual = dict(
        find_component_roots(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == {node: root for node, root in enumerate(expected) if node != root}


def test_finds_roots_of_long_shuffled_path_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    assert_component_roots(
        spark, 300, [*zip(path, path[1:], strict=False), *edges, (7, 7)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_roots_of_star_graphs_with_low_and_high_hub_ids(spark):
    edges = [(0, leaf) for leaf in range(1, 200)] + [
        (399, leaf) for leaf in range(200, 399)
    ]
    assert_component_roots(spark, 400, edges * 2)
