"""k-means, bisecting k-means and power iteration clustering.

Both k-means variants initialise by splitting the highest-cost cluster on its first principal
component (Su and Dy, 2007). This is deterministic, so the result does not depend on partitioning.
The per-row cost of a pass is quadratic in the vector size, suitable up to a few hundred dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.draws import normal
from tablelearn.functions.numeric import double_literal
from tablelearn.learning.pca import PrincipalComponents
from tablelearn.operators.blocks import RowBlocks, as_matrix, map_vectors
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.moments import (
    Moments,
    compute_block_moments,
    merge_grouped_moments,
    get_moments_fan_in,
)
from tablelearn.operators.propagation import PregelRunner, VertexProgram
from tablelearn.runtime.frames import create_local_df, aggregate_by
from tablelearn.runtime.scratch import pin_measuring

# Approximate limits on the centres and vectors compared per task in a nearest-centre search.
CENTRES_PER_TILE = 4096
VECTORS_PER_BLOCK = 20_000

_CANDIDATE_TYPE = "struct<squared_distance: double, centre_id: bigint>"
_NEAREST_COLUMNS = ("_offer.centre_id", "_offer.squared_distance")

AssignFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """Zero-indexed centres, cluster sizes, sum of squared distances and assignment function."""

    centres: np.ndarray
    sizes: list[float]
    cost: float
    assign: AssignFn

    def with_cluster(self, table: DataFrame, vector: str) -> DataFrame:
        """Add the ``cluster`` of each ``vector`` and its ``squared_distance`` to that centre."""
        assignment = map_vectors(
            vector, partial(_assign_with_distance, self.assign, self.centres)
        )
        return table.withColumn("_found", assignment).selectExpr(
            *table.columns,
            "CAST(_found[0] AS INT) AS cluster",
            "_found[1] AS squared_distance",
        )

    def facts(self) -> dict[str, object]:
        """Return the centres, sizes and cost as plain Python values for reporting."""
        return {
            "centres": self.centres.tolist(),
            "sizes": self.sizes,
            "cost": self.cost,
        }


# A clustering algorithm, such as ``kmeans``, that takes weighted points and a cluster count.
ClusteringMethod = Callable[[RowBlocks, int], Clustering]


def cache_weighted_points(
    table: DataFrame, vector: str, weight: str = "1"
) -> RowBlocks:
    """Cache vectors for clustering. Pass duplicate vectors once, with their count as ``weight``."""
    return RowBlocks(table, f"concat(CAST({vector} AS ARRAY<DOUBLE>), array({weight}))")


def kmeans(points: RowBlocks, k: int, max_iterations: int = 20) -> Clustering:
    """Fit up to ``k`` clusters to non-empty :func:`cache_weighted_points` by Lloyd's algorithm."""
    initial_clustering = bisecting_kmeans(points, k, max_iterations=1)
    centres = initial_clustering.centres
    for iteration in range(1, max_iterations + 1):
        clusters = _compute_cluster_moments(
            points, partial(_assign_to_nearest, centres)
        )
        means = np.array([cluster.mean for cluster in clusters.values()])
        centres = centres[list(clusters)]
        if iteration == max_iterations or _has_converged(centres, means):
            break
        centres = means
    return _build_clustering(
        list(clusters.values()), centres, partial(_assign_to_nearest, centres)
    )


def bisecting_kmeans(points: RowBlocks, k: int, max_iterations: int = 20) -> Clustering:
    """Split the highest-cost cluster by 2-means until there are ``k``, or none can be split.

    Vectors are assigned to clusters by applying the splits in order, and each centre is the mean of
    its members.
    """
    if k < 1 or not points.rows:
        raise ValueError("clustering needs at least one cluster and one vector")
    splits: list[tuple[int, np.ndarray]] = []
    clusters = _compute_cluster_moments(points, partial(_assign_by_splits, ()))
    while len(clusters) < k:
        parent = max(clusters, key=lambda label: np.trace(clusters[label].scatter))
        pca = PrincipalComponents.of(clusters[parent], 1)
        child_centres = clusters[parent].mean + np.outer(
            [-1, 1], pca.loadings * np.sqrt(pca.variances)
        )
        for _ in range(max_iterations):
            split = (parent, child_centres)
            new_clusters = _compute_cluster_moments(
                points, partial(_assign_by_splits, (*splits, split))
            )
            if len(new_clusters) == len(clusters):
                return _build_clustering_from_splits(clusters, splits)
            child_centres = np.array(
                [new_clusters[parent].mean, new_clusters[len(clusters)].mean]
            )
            if _has_converged(split[1], child_centres):
                break
        clusters = new_clusters
        splits.append(split)
    return _build_clustering_from_splits(clusters, splits)


def recompute_centres(points: RowBlocks, found: Clustering) -> Clustering:
    """Recompute each centre as the exact mean of its members, keeping assignments unchanged."""
    clusters = list(_compute_cluster_moments(points, found.assign).values())
    return _build_clustering(
        clusters, np.array([cluster.mean for cluster in clusters]), found.assign
    )


def compute_cost(points: RowBlocks, centres: np.ndarray) -> float:
    """Return the weighted sum of squared distances from each point to its nearest centre."""
    cost = points.reduce(
        lambda block: _find_nearest_centres(centres, block[:, :-1])[1] @ block[:, -1]
    )
    return float(cost or 0.0)


def with_nearest_centre(table: DataFrame, vector: str, centres: DataFrame) -> DataFrame:
    """Add the ``centre_id`` nearest to each ``vector``, and the ``squared_distance`` to it.

    ``centres`` has an integer ``centre_id`` and an array ``centre``, and ties go to the smaller id.
    Centres that fit in one tile are collected and shipped in the UDF closure. Larger sets stay
    distributed, and each block of vectors is cogrouped once with each tile of centres.
    """
    centres = centres.selectExpr("bigint(centre_id) AS centre_id", "centre")
    vector_col = F.expr(f"CAST({vector} AS ARRAY<DOUBLE>)")
    local_centres = centres.limit(CENTRES_PER_TILE + 1).toArrow()
    if 0 < len(local_centres) <= CENTRES_PER_TILE:
        nearest_udf = F.arrow_udf(
            lambda vectors: _find_nearest_in_tile(vectors, local_centres),
            _CANDIDATE_TYPE,
        )
        return table.withColumn("_offer", nearest_udf(vector_col)).select(
            *table.columns, *_NEAREST_COLUMNS
        )

    indexed_df = table.withColumn("_row", F.monotonically_increasing_id())
    materialised_df, metrics = pin_measuring(
        indexed_df, blocks=f"count(1) DIV {VECTORS_PER_BLOCK} + 1"
    )
    num_blocks = metrics["blocks"]
    num_tiles = centres.count() // CENTRES_PER_TILE + 1
    blocks_df = materialised_df.select(
        F.expr(f"pmod(xxhash64(_row), {num_blocks}) AS block"),
        F.expr(f"explode(sequence(0L, {num_tiles - 1})) AS tile"),
        "_row",
        vector_col.alias("vector"),
    )
    tiles_df = centres.selectExpr(
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        f"pmod(xxhash64(centre_id), {num_tiles}) AS tile",
        "*",
    )

    def find_candidates(block: pa.Table, tile: pa.Table) -> pa.Table:
        block = block if len(tile) else block[:0]
        candidates = _find_nearest_in_tile(block["vector"].combine_chunks(), tile)
        return pa.table({"_row": block["_row"], "_offer": candidates})

    cogrouped = blocks_df.groupBy("block", "tile").cogroup(
        tiles_df.groupBy("block", "tile")
    )
    candidates_df = cogrouped.applyInArrow(
        find_candidates, f"_row bigint, _offer {_CANDIDATE_TYPE}"
    )
    nearest_df = aggregate_by(candidates_df, ["_row"], _offer="min(_offer)")
    return materialised_df.join(nearest_df, "_row", "left").select(
        *table.columns, *_NEAREST_COLUMNS
    )


def compute_power_iteration_embedding(
    similarities: DataFrame, iterations: int, seed: int = 0
) -> DataFrame:
    """Compute the power iteration clustering embedding of a graph ``(i, j, weight)`` of any size.

    Returns ``(id, neighbours, strength, start_value, final_value)``. Each vertex starts from a
    standard normal value that depends only on its id and the seed, and takes the weighted mean of
    its neighbours in each iteration. The final values are L1-normalised.
    """
    edges = LookupTable.of(
        similarities.selectExpr("stack(2, i, j, j, i) AS (src, dst)", "weight")
    )
    degrees_df = aggregate_by(
        edges.table, ["src"], fan_out="count(1)", strength="sum(weight)"
    )
    init_exprs = (
        f"{normal('start', seed, 'src')} AS {name}"
        for name in ("start", "value", "signal")
    )
    mean_expr = "sum(message) / max(strength)"
    with PregelRunner(
        edges, VertexProgram("signal * weight", value=mean_expr, signal=mean_expr)
    ) as runner:
        initial_df = degrees_df.selectExpr(
            "src AS id", "fan_out", "strength", *init_exprs
        )
        # Means stay within the initial range, so normalising once equals normalising every step.
        vertices_df, metrics = runner.advance(
            initial_df, iterations, size="sum(abs(value))"
        )
    return vertices_df.selectExpr(
        "id",
        "fan_out AS neighbours",
        "strength",
        "start AS start_value",
        f"value / {double_literal(metrics['size'] or 1)} AS final_value",
    )


def power_iteration(
    similarities: DataFrame, weight: str, k: int, iterations: int
) -> DataFrame:
    """Return ``(id, cluster)`` for the undirected graph ``(i, j, weight)`` (Lin and Cohen, 2010).

    Random initialisation is seeded per partition, so the same partitioning gives the same clusters.
    """
    if similarities.isEmpty():
        return create_local_df(similarities.sparkSession, [], "id bigint, cluster int")
    pic = PowerIterationClustering(
        k=k,
        maxIter=iterations,
        initMode="random",
        srcCol="i",
        dstCol="j",
        weightCol=weight,
    )
    return pic.assignClusters(similarities)


def _find_nearest_centres(
    centres: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties go to the first centre."""
    labels = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)
    for label, centre in enumerate(centres):
        distances = np.square(points - centre).sum(axis=1)
        labels[distances < min_distances], min_distances = label, np.minimum(
            min_distances, distances
        )
    return labels, min_distances


def _assign_to_nearest(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _find_nearest_centres(centres, points)[0]


def _find_nearest_in_tile(vectors: pa.Array, tile: pa.Table) -> pa.Array:
    """Return the squared distance and id of each vector's nearest centre within ``tile``."""
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    if len(vectors):
        tile = tile.sort_by("centre_id")
        labels, distances = _find_nearest_centres(
            as_matrix(tile["centre"].combine_chunks()), as_matrix(vectors)
        )
        ids = tile["centre_id"].to_numpy()[labels]
    return pa.StructArray.from_arrays(
        [distances, ids], ["squared_distance", "centre_id"]
    )


def _assign_by_splits(
    splits: Sequence[tuple[int, np.ndarray]], points: np.ndarray
) -> np.ndarray:
    """Apply splits in order: parent points nearer split ``n``'s second centre get label ``n``."""
    labels = np.zeros(len(points), dtype=int)
    for child, (parent, child_centres) in enumerate(splits, start=1):
        member_indices = np.flatnonzero(labels == parent)
        labels[
            member_indices[
                _assign_to_nearest(child_centres, points[member_indices]) == 1
            ]
        ] = child
    return labels


def _assign_with_distance(
    assign: AssignFn, centres: np.ndarray, points: np.ndarray
) -> np.ndarray:
    labels = assign(points)
    return np.column_stack([labels, np.square(points - centres[labels]).sum(axis=1)])


def _compute_cluster_moments(points: RowBlocks, assign: AssignFn) -> dict[int, Moments]:
    """Compute the moments of each non-empty cluster, ordered by cluster label."""

    def aggregate_block(block: np.ndarray) -> dict[int, tuple]:
        labels = assign(block[:, :-1])
        members = {int(label): block[labels == label] for label in np.unique(labels)}
        return {
            label: compute_block_moments(rows[:, :-1], rows[:, -1])
            for label, rows in members.items()
        }

    moments_by_label = points.reduce(
        aggregate_block, merge_grouped_moments, get_moments_fan_in(points.width, 16)
    )
    return {
        label: Moments.of(moments_by_label[label]) for label in sorted(moments_by_label)
    }


def _has_converged(centres: np.ndarray, means: np.ndarray) -> bool:
    return np.allclose(
        centres, means, rtol=0.0, atol=1e-9 * np.ptp(means, axis=0).max()
    )


def _build_clustering_from_splits(
    clusters: dict[int, Moments], splits: Sequence[tuple[int, np.ndarray]]
) -> Clustering:
    means = np.array([cluster.mean for cluster in clusters.values()])
    return _build_clustering(
        list(clusters.values()), means, partial(_assign_by_splits, tuple(splits))
    )


def _build_clustering(
    clusters: Sequence[Moments], centres: np.ndarray, assign: AssignFn
) -> Clustering:
    cost = sum(
        np.trace(cluster.scatter)
        + cluster.rows * np.square(cluster.mean - centre).sum()
        for cluster, centre in zip(clusters, centres, strict=True)
    )
    return Clustering(
        centres, [float(cluster.rows) for cluster in clusters], float(cost), assign
    )
