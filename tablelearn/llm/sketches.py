"""Four-bit quantised sketches of unit vectors, used to prune dissimilar pairs.

Each sketch approximates its vector and is stored with its quantisation error. By the triangle
inequality, the distance between two vectors is at least that of their sketches minus both errors.
"""

from __future__ import annotations

import math

import numpy as np

# Components are quantised to integers of at most this magnitude, so each fits in four bits.
_MAX_QUANTISATION_LEVEL = 7
# Allows for rounding errors to float32, and for rounding in cosines near 1.
_ERROR_TOLERANCE = 1e-6


def encode_sketches(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise unit vectors to two components per byte; return the codes and their error bounds."""
    dim = unit_vectors.shape[1]
    levels = np.rint(
        unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
        * _MAX_QUANTISATION_LEVEL
    )
    nibbles = (np.pad(levels, [(0, 0), (0, dim % 2)]) + _MAX_QUANTISATION_LEVEL).astype(
        np.uint8
    )
    codes = nibbles[:, ::2] << 4 | nibbles[:, 1::2]
    errors = (
        np.linalg.norm(unit_vectors - decode_sketches(codes, dim), axis=1)
        + _ERROR_TOLERANCE
    )
    return codes, errors.astype(np.float32)


def decode_sketches(codes: np.ndarray, dim: int) -> np.ndarray:
    """Decode sketches into unit vectors with ``dim`` components."""
    nibbles = np.dstack([codes >> 4, codes & 15]).reshape(len(codes), -1)[:, :dim]
    levels = nibbles.astype(float) - _MAX_QUANTISATION_LEVEL
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)


def may_reach_min_cosine(
    cosines: np.ndarray, errors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Flag the pairs that could reach ``min_cosine``, given sketch cosines and summed errors."""
    return (
        2 - 2 * cosines <= (math.sqrt(2 - 2 * min_cosine) + errors.astype(float)) ** 2
    )
