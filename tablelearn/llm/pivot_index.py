"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots, in order. The vector is added to the inverted lists of
the first few, and two vectors in the same list are candidates if their signatures share enough
pivots. Candidates are verified by double-precision cosine similarity, so false negatives are
possible but false positives are not. With more pivots, similar vectors agree less on the first few,
so the signature length and lists per vector scale with the pivot count, then grow further until
calibration pairs at the threshold reach the target recall.

The lists store 4-bit sketches instead of vectors. Sketches prune nearly all candidates without
dropping a true link, and a full vector is shuffled only to lists where it still has a candidate.

Pairs are never shuffled. Lists are split into blocks of bounded size, and a task that compares two
blocks returns only each vector's link count and one vector that it is connected to.

By the triangle inequality, vectors within half the threshold angle of a pivot all link to each
other. Links in a large dense group of this kind (a *family*) are counted without comparing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.draws import uniform
from tablelearn.llm import sketches
from tablelearn.llm.batches import select_aliased, with_computed_columns
from tablelearn.llm.components import with_component_ids
from tablelearn.operators.lookup import LookupTable
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import stage_table, stage_with_metrics

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# A tile is a pair of blocks from one pivot's inverted list, limited to vectors of one dimension.
_TILE_KEYS = ["pivot", "low", "high", "length"]
_PLACEMENT_SCHEMA = "node bigint, pivot int, low bigint, high bigint, block bigint"
_INDEX_FIELDS_SCHEMA = (
    "pivots binary, lists array<int>, core int, length int, sketch binary, error float"
)
_IS_VALID_VECTOR = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
# Rows per matrix operation, which keeps every intermediate matrix small.
_ROWS_PER_CHUNK = 256
# Upper bound on the error in a pivot's norm from storing it in single precision.
_FLOAT32_TOLERANCE = 1e-6
# Above this pivot count, the signature length and lists per vector are scaled up.
_BASE_PIVOTS = 512
# Both keep growing until this recall is reached on up to this many calibration pairs.
_CALIBRATION_RECALL = 0.995
_CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class PivotIndexParams:
    """Tuning parameters for the pivot index.

    About ``pivots_per_root * sqrt(n)`` pivots are sampled from ``n`` distinct vectors, capped at
    ``max_pivots`` to bound the data collected and sent to tasks. A signature has ``described``
    pivots, a vector is indexed under the first ``listed`` of them, and candidates share at least
    ``min_shared``. The first two are lower bounds, which are raised to maintain recall. A task
    compares two blocks of up to about ``block_rows`` vectors. A dense group has at least
    ``min_family`` distinct vectors.
    """

    described: int = 24
    listed: int = 10
    min_shared: int = 5
    pivots_per_root: float = 8.0
    max_pivots: int = 1 << 16
    block_rows: int = 8192
    min_family: int = 256
    seed: int = 0

    @property
    def pivot_type(self) -> np.dtype:
        """The smallest dtype that can hold any pivot id."""
        return np.min_scalar_type(self.max_pivots - 1)

    def widened(self, factor: float) -> PivotIndexParams:
        """Return a copy with ``described`` and ``listed`` scaled by ``factor``."""
        return replace(
            self,
            described=round(self.described * factor),
            listed=round(self.listed * factor),
        )


def find_near_duplicate_vectors(
    table: DataFrame,
    min_cosine: float = 0.9,
    index: PivotIndexParams = PivotIndexParams(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``key``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other rows found at ``min_cosine`` or above, and the component id is the
    smallest key in the connected component. Identical vectors are indexed once and always link,
    including in duplicate rows. Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links. Vectors of different dimensions never link. A component with
    only null keys has a null id. Empty input returns an empty result.
    """
    typed_df = select_aliased(table, id=key, vector=vector).selectExpr(
        "id", "CAST(vector AS array<double>) AS vector"
    )
    digests = (
        f"xxhash64({salt}, vector, size(vector)) AS {_DIGEST_COLUMNS[salt]}"
        for salt in (0, 1)
    )
    hashed_df = typed_df.selectExpr("*", *digests)
    distinct_df = aggregate_by(
        hashed_df.where(_IS_VALID_VECTOR),
        [*_DIGEST_COLUMNS, "vector"],
        first_id="min(id)",
        copies="count(1)",
    )
    nodes, metrics = stage_with_metrics(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        "vectors",
        rows="count(1)",
    )

    pivots = _choose_pivots(nodes, metrics["rows"], min_cosine, index)
    index = _calibrate_index(index, pivots, min_cosine)
    indexed_df = _with_index_fields(
        nodes.select("node", "copies", "vector"), pivots, min_cosine, index
    )
    members = _with_dense_groups(stage_table(indexed_df, "pivot-index"), index)
    implied_links = members.where("family >= 0").selectExpr(
        "node", "family_rows - copies", "family"
    )
    links = stage_table(
        _find_verified_links(members, min_cosine, index).union(implied_links),
        "vector-links",
    )

    degrees = aggregate_by(links, ["node"], links="sum(links)")
    node_degrees = nodes.drop("vector").join(degrees, "node", "left")
    components = with_component_ids(
        node_degrees.withColumn("n_links", F.expr("coalesce(links, 0) + copies - 1")),
        links.selectExpr("node AS a", "peer AS b"),
    )
    groups = LookupTable.of(
        components.where("n_links > 0").select(
            *_DIGEST_COLUMNS, "n_links", "component_id"
        )
    )
    return groups.attach(hashed_df.drop("vector"), _DIGEST_COLUMNS).select(
        F.col("id").alias(key),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component_id, id) AS component_id"),
    )


def _choose_pivots(
    nodes: DataFrame, rows: int, min_cosine: float, index: PivotIndexParams
) -> np.ndarray:
    """Sample unit vectors as pivots, dropping any that are too close to an earlier sample.

    Otherwise a large group of near duplicates would contribute many pivots. Its members would rank
    those by noise, so their signatures would barely overlap.
    """
    fraction = min(index.pivots_per_root * math.sqrt(rows), index.max_pivots) / max(
        rows, 1
    )
    draws_df = nodes.withColumn(
        "draw", F.expr(uniform("pivot", index.seed, *_DIGEST_COLUMNS))
    )
    sample = (
        draws_df.where(F.col("draw") < fraction).orderBy("draw").limit(index.max_pivots)
    )
    vectors = sample.select("vector").toArrow().column(0).combine_chunks()
    pivots = _normalise_rows(_to_scaled_matrix(vectors)).astype(np.float32)
    cosine_cutoff = math.cos(min(1.25 * math.acos(min_cosine), math.pi / 2))
    is_redundant = np.zeros(len(pivots), bool)
    for chunk in _chunk_rows(np.arange(len(pivots))):
        is_close = pivots[chunk] @ pivots[: chunk[-1]].T >= cosine_cutoff
        is_redundant[chunk] = np.tril(is_close, chunk[0] - 1).any(axis=1)
    return pivots[~is_redundant]


def _calibrate_index(
    index: PivotIndexParams, pivots: np.ndarray, min_cosine: float
) -> PivotIndexParams:
    """Scale the index with the fourth root of the pivot count, then widen it to the target recall.

    Vectors with a common direction need a wider index, since only their residuals rank the pivots.
    """
    factor = max(len(pivots) / _BASE_PIVOTS, 1) ** 0.25
    chunks = _chunk_rows(np.arange(min(len(pivots), _CALIBRATION_PAIRS)))
    while (params := index.widened(factor)).listed < len(pivots) - 2:
        is_found = np.concatenate(
            [
                _check_calibration_pairs(pivots, ids, min_cosine, params)
                for ids in chunks
            ]
        )
        if is_found.mean() >= _CALIBRATION_RECALL:
            break
        factor *= 1.2
    return params


def _check_calibration_pairs(
    pivots: np.ndarray,
    anchor_ids: np.ndarray,
    min_cosine: float,
    index: PivotIndexParams,
) -> np.ndarray:
    """Check whether each anchor pivot and a synthetic point at ``min_cosine`` would be candidates.

    The point is placed towards the anchor's nearest pivot to stay within the data distribution.
    Both pivots are excluded from the pair's signatures.
    """
    anchors = pivots[anchor_ids]
    rows = np.arange(len(anchor_ids))
    cosines = anchors @ pivots.T
    cosines[rows, anchor_ids] = -np.inf
    neighbour_ids = cosines.argmax(axis=1)
    tangents = pivots[neighbour_ids] - cosines[rows, neighbour_ids, None] * anchors
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(_FLOAT32_TOLERANCE)
    signatures = []
    for unit_vectors in (
        anchors,
        min_cosine * anchors + math.sqrt(1 - min_cosine**2) * tangents,
    ):
        distances = -unit_vectors @ pivots.T
        distances[rows, anchor_ids] = distances[rows, neighbour_ids] = np.inf
        signatures.append(
            _smallest_k_indices(distances, min(index.described, len(pivots) - 2))
        )

    def count_shared_pivots(count: int) -> np.ndarray:
        combined = np.sort(
            np.hstack([signature[:, :count] for signature in signatures])
        )
        return (np.diff(combined) == 0).sum(axis=1)

    min_shared = min(index.min_shared, signatures[0].shape[1])
    return (count_shared_pivots(index.listed) > 0) & (
        count_shared_pivots(index.described) >= min_shared
    )


def _smallest_k_indices(rows: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest values in each row, smallest value first."""
    indices = np.argpartition(rows, count - 1, axis=1)[:, :count]
    order = np.take_along_axis(rows, indices, axis=1).argsort(axis=1)
    return np.take_along_axis(indices, order, axis=1).astype(np.int32)


def _with_index_fields(
    nodes: DataFrame, pivots: np.ndarray, min_cosine: float, index: PivotIndexParams
) -> DataFrame:
    """Add each vector's nearest ``pivots`` as packed ids, its inverted ``lists`` and a ``sketch``.

    ``core`` is the nearest pivot if it lies within half the threshold angle, and null otherwise.
    """
    signature_length = min(index.described, len(pivots))
    core_cosine = math.cos(math.acos(min_cosine) / 2) + _FLOAT32_TOLERANCE

    def find_nearest_pivots(chunk: np.ndarray) -> np.ndarray:
        return _smallest_k_indices(
            -chunk.astype(np.float32) @ pivots[:, : chunk.shape[1]].T, signature_length
        )

    def compute_index_fields(vectors: pa.Array) -> list:
        unit_vectors = _normalise_rows(_to_scaled_matrix(vectors))
        lengths = vectors.value_lengths().to_numpy()
        truncated = unit_vectors[:, : pivots.shape[1]]
        signatures = np.vstack(
            [find_nearest_pivots(chunk) for chunk in _chunk_rows(truncated)]
        )
        cosines = (truncated * pivots[signatures[:, 0], : truncated.shape[1]]).sum(
            axis=1
        )
        cores = pa.array(signatures[:, 0], mask=cosines < core_cosine)
        codes, errors = sketches.encode_sketches(unit_vectors)
        return [
            [row.tobytes() for row in signatures.astype(index.pivot_type)],
            list(signatures[:, : index.listed]),
            cores,
            lengths,
            [
                code[:size].tobytes()
                for code, size in zip(codes, (lengths + 1) // 2, strict=True)
            ],
            errors,
        ]

    return with_computed_columns(
        nodes, ["vector"], _INDEX_FIELDS_SCHEMA, compute_index_fields
    )


def _with_dense_groups(described: DataFrame, index: PivotIndexParams) -> DataFrame:
    """Add ``family`` (the dense group's lowest node id, or -1 if none) and the group's row count."""
    cores = aggregate_by(
        described.where("core IS NOT NULL"),
        ["core", "length"],
        family="min(node)",
        family_rows="sum(copies)",
        members="count(1)",
    )
    dense_groups = LookupTable.of(
        cores.where(f"members >= {index.min_family}").drop("members")
    )
    return dense_groups.attach(described, ["core", "length"]).fillna(-1, "family")


def _find_verified_links(
    members: DataFrame, min_cosine: float, index: PivotIndexParams
) -> DataFrame:
    """Prefilter each tile using sketches, then verify the remaining candidates on full vectors."""
    tiles = _build_tiles(members, index).groupBy(*_TILE_KEYS)
    candidates = LookupTable.of(
        tiles.applyInArrow(
            lambda t: _prefilter_tile(t, min_cosine, index), _PLACEMENT_SCHEMA
        )
    )
    vectors = members.select("node", "copies", "vector", "length", "pivots")
    candidate_tiles = candidates.join(vectors, ["node"], "inner").groupBy(*_TILE_KEYS)
    return candidate_tiles.applyInArrow(
        lambda tile: _verify_tile(tile, min_cosine, index),
        "node bigint, links bigint, peer bigint",
    )


def _build_tiles(members: DataFrame, index: PivotIndexParams) -> DataFrame:
    """Build the inverted lists and replicate each entry to every tile that includes its block.

    In each list, a dense group gets its own blocks, which are never paired with each other.
    """
    entries = members.selectExpr("*", "explode(lists) AS pivot")
    block_counts = aggregate_by(
        entries, ["pivot", "family"], blocks=f"ceil(count(1) / {index.block_rows})"
    )
    block_ranges = block_counts.selectExpr(
        "*",
        "sum(blocks) OVER (PARTITION BY pivot ORDER BY family) - blocks AS first_block",
        "sum(blocks) OVER (PARTITION BY pivot) - if(family < 0, 0, blocks) AS partners",
    )
    pairable_df = (
        LookupTable.of(block_ranges)
        .attach(entries, ["pivot", "family"])
        .where("partners > 0")
    )
    paired_df = pairable_df.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    ).selectExpr(
        "*",
        "first_block + pmod(xxhash64(node), blocks) AS block",
        "partner + if(family < 0 OR partner < first_block, 0, blocks) AS other",
    )
    return paired_df.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        *("block", "length", "pivots", "sketch", "pivot", "node", "error"),
    )


def _prefilter_tile(
    tile: pa.Table, min_cosine: float, index: PivotIndexParams
) -> pa.Table:
    """Return the tile entries with at least one candidate that the sketches cannot rule out."""
    directions = sketches.decode_sketches(
        _unpack_rows(tile["sketch"], np.uint8), tile["length"][0].as_py()
    )
    errors = tile["error"].to_numpy()
    has_candidate = np.zeros(len(tile), bool)
    for left, right, is_candidate in _iter_candidate_pairs(tile, index):
        cosines = directions[left] @ directions[right].T
        is_candidate &= sketches.may_reach_min_cosine(
            cosines, errors[left, None] + errors[right], min_cosine
        )
        has_candidate[left[is_candidate.any(axis=1)]] = True
        has_candidate[right[is_candidate.any(axis=0)]] = True
    return tile.select(["node", "pivot", "low", "high", "block"]).filter(has_candidate)


def _verify_tile(
    tile: pa.Table, min_cosine: float, index: PivotIndexParams
) -> pa.Table:
    """Verify a tile's candidates and return each linked node's link count and union-find root."""
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_candidate in _iter_candidate_pairs(tile, index):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero(is_candidate & (cosines >= min_cosine))
        np.add.at(link_counts, left[rows], copies[right[columns]])
        np.add.at(link_counts, right[columns], copies[left[rows]])
        _union_sets(roots, left[rows], right[columns])
    return pa.table({"node": nodes, "links": link_counts, "peer": nodes[roots]}).filter(
        link_counts > 0
    )


def _iter_candidate_pairs(
    tile: pa.Table, index: PivotIndexParams
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left row indices, right row indices and a candidate mask for each pair of chunks.

    Two vectors may share several lists. To avoid duplicates, only the lowest pivot emits the pair.
    """
    pivots = _unpack_rows(tile["pivots"], index.pivot_type).astype(np.int32)
    list_ids = pivots[:, : index.listed]
    # Replace ids at or above this tile's pivot with a per-row sentinel that matches no other row.
    lower_list_ids = np.where(
        list_ids < tile["pivot"][0].as_py(), list_ids, ~np.c_[: len(tile)]
    )
    min_shared = min(index.min_shared, pivots.shape[1])
    low, high = (tile[side][0].as_py() for side in ("low", "high"))
    block_chunks = [
        _chunk_rows(np.flatnonzero(tile["block"].to_numpy() == block))
        for block in (low, high)
    ]
    chunk_pairs = (
        product(*block_chunks)
        if low < high
        else combinations_with_replacement(block_chunks[0], 2)
    )
    for left, right in chunk_pairs:
        is_candidate = _count_overlaps(pivots[left], pivots[right]) >= min_shared
        is_candidate &= (
            _count_overlaps(lower_list_ids[left], lower_list_ids[right]) == 0
        )
        if left is right:
            is_candidate = np.triu(is_candidate, 1)
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        yield left[rows], right[columns], is_candidate[np.ix_(rows, columns)]


def _count_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the values shared by each row of ``left`` and each row of ``right``."""
    values, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(values), len(right)), np.int16)
    membership[inverse[len(left) :], np.c_[: len(right)]] = 1
    return sum(membership[column] for column in inverse[: len(left)].T)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place. ``roots`` maps a row to the lowest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (ancestors := roots[roots])).any():
            roots[:] = ancestors


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return vectors as zero-padded rows, each scaled by a power of two to keep its square finite."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    return np.ldexp(rows, -exponents)


def _unpack_rows(column: pa.ChunkedArray, kind: DTypeLike) -> np.ndarray:
    """Decode equal-length byte strings into a matrix of dtype ``kind``."""
    return np.frombuffer(b"".join(column.to_numpy()), kind).reshape(len(column), -1)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    ]
