"""A random forest trained with Spark ML and evaluated on NumPy arrays inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.runtime.scratch import checkpoint_table, new_scratch_path

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. A leaf's child indices both point to itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    positive_shares: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over the leaves it reaches."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while True:
            values = np.take_along_axis(rows, self.features[nodes], axis=1)
            goes_left = values <= self.thresholds[nodes]
            children = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
            if (children == nodes).all():
                return self.positive_shares[nodes].mean(axis=1)
            nodes = children


def fit_forest(
    train_df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> Forest:
    """Fit a random forest on ``train_df``, which has a boolean ``label`` and a ``features`` array."""
    vectors_df = train_df.select(
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        array_to_vector("features").alias("features"),
    )
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    # PySpark does not expose tree nodes, so read them from the saved model.
    model_path = new_scratch_path(train_df.sparkSession, "forest")
    estimator.fit(checkpoint_table(vectors_df)).write().save(model_path)
    model_df = train_df.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = model_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "greatest(leftChild - id, 0) AS to_left",
        "greatest(rightChild - id, 0) AS to_right",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5)",
    ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, features, thresholds, left_offsets, right_offsets, positive_probs = (
        map(np.array, sorted_nodes.columns)
    )
    indices = np.arange(len(node_ids))
    return Forest(
        indices[node_ids == 0],
        features,
        thresholds,
        indices + left_offsets,
        indices + right_offsets,
        positive_probs,
    )
