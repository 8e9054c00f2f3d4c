"""Tests that sketches prune dissimilar pairs but never one that meets the cosine threshold."""

import numpy as np
import pytest

from tablelearn.llm import sketches


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_candidate_mask(unit_vectors, min_cosine):
    codes, errors = sketches.encode_sketches(unit_vectors)
    directions = sketches.decode_sketches(codes, unit_vectors.shape[1])
    return sketches.may_reach_min_cosine(
        directions @ directions.T, errors[:, None] + errors, min_cosine
    )


@pytest.mark.parametrize("width", [1, 2, 3, 8, 65])
@pytest.mark.parametrize("min_cosine", [-1.0, 0.0, 0.5, 0.9, 0.999, 1.0])
def test_pruning_has_no_false_negatives(width, min_cosine):
    rng = np.random.default_rng(width)
    vectors = np.vstack(
        [rng.normal(size=(200, width)), rng.standard_cauchy((200, width))]
    )
    unit_vectors = l2_normalize(
        np.vstack([vectors, vectors + rng.normal(0, 0.4, vectors.shape), np.eye(width)])
    )
    assert get_candidate_mask(unit_vectors, min_cosine)[
        unit_vectors @ unit_vectors.T >= min_cosine
    ].all()


def test_prunes_unrelated_vectors_with_four_bits_per_dimension():
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(1000, 64)))
    assert sketches.encode_sketches(unit_vectors)[0].nbytes == 1000 * 32
    assert (get_candidate_mask(unit_vectors, 0.9) == np.eye(1000)).all()
