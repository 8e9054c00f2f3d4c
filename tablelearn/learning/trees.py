"""Binary classification with ``pyspark.ml`` decision trees, random forests and boosted trees.

Every feature is treated as continuous.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.runtime.frames import create_local_df
from tablelearn.runtime.scratch import checkpoint_table, new_scratch_path

NODE_SCHEMA = (
    "node_id int, slot int, threshold double, examples bigint, ones bigint, gini double, "
    "prediction double"
)

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class _Algorithm:
    estimator: type
    model: type
    settings: dict[str, Any]


ALGORITHMS = {
    "boosted_trees": _Algorithm(
        ml.GBTClassifier,
        ml.GBTClassificationModel,
        {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1},
    ),
    "forest": _Algorithm(
        ml.RandomForestClassifier,
        ml.RandomForestClassificationModel,
        {"numTrees": 3, "maxDepth": 4, "maxBins": 32, "featureSubsetStrategy": "sqrt"},
    ),
    # minInfoGain rejects splits whose impurity reduction is only rounding error.
    "tree": _Algorithm(
        ml.DecisionTreeClassifier,
        ml.DecisionTreeClassificationModel,
        {"maxDepth": 5, "maxBins": 32, "minInfoGain": 1e-12},
    ),
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted ``pyspark.ml`` model of one of the ``ALGORITHMS``."""

    algorithm: str
    fitted: Any

    def classify(self, examples: DataFrame) -> DataFrame:
        """Add the ``prediction`` and a ``score`` that increases with the probability of class 1.

        A random forest predicts by majority vote. Ties predict class 0.
        """
        vectors_df = examples.withColumn("_vector", array_to_vector("features"))
        if self.algorithm == "forest":
            # A tree trained on an empty sample has no probabilities, but still predicts a class.
            scored_df = _transform(self.fitted, vectors_df, rawPredictionCol="_scores")
            vote_cols = [f"_vote_{index}" for index in range(self.fitted.getNumTrees)]
            for vote_col, tree in zip(vote_cols, self.fitted.trees, strict=True):
                scored_df = _transform(tree, scored_df, predictionCol=vote_col)
            is_positive = f"2 * ({' + '.join(vote_cols)}) > {len(vote_cols)}"
        else:
            scored_df = _transform(self.fitted, vectors_df, probabilityCol="_scores")
            is_positive = "score > 0.5D"
        return scored_df.withColumn("score", vector_to_array("_scores")[1]).select(
            *examples.columns,
            "score",
            F.expr(f"CAST({is_positive} AS DOUBLE) AS prediction"),
        )

    def rules(self, feature_names: Sequence[str]) -> str:
        """Format the trees as nested if-else rules using ``feature_names``."""
        return re.sub(
            r"feature (\d+)",
            lambda match: feature_names[int(match[1])],
            self.fitted.toDebugString,
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node of a single tree, with its training example counts.

        The root is node 1. Node ``k`` sends values of ``slot`` up to ``threshold`` to node ``2k``
        and the rest to ``2k + 1``. Both ``slot`` and ``threshold`` are null for leaves.
        """
        if self.algorithm != "tree":
            raise ValueError(f"a {self.algorithm} model is not a single tree")
        # The Python API does not expose tree nodes, so read them from the saved model.
        model_path = new_scratch_path(spark, "tree")
        self.fitted.write().save(model_path)
        saved_nodes = {
            node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()
        }
        rows, stack = [], [(1, saved_nodes[0])]
        while stack:
            node_id, node = stack.pop()
            negatives, positives = map(int, node.impurityStats)
            positive_rate = positives / (negatives + positives)
            split = (None, None)
            if node.leftChild >= 0:
                split = (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold[0],
                )
                stack.append((2 * node_id, saved_nodes[node.leftChild]))
                stack.append((2 * node_id + 1, saved_nodes[node.rightChild]))
            rows.append(
                (
                    node_id,
                    *split,
                    negatives + positives,
                    positives,
                    2 * positive_rate * (1 - positive_rate),
                    float(positives > negatives),
                )
            )
        return create_local_df(spark, sorted(rows), NODE_SCHEMA)


def fit_trees(
    examples: DataFrame,
    num_features: int,
    key: str,
    algorithm: str,
    seed: int = 0,
    **settings: Any,
) -> TreeModel | None:
    """Fit one of the ``ALGORITHMS``, with ``settings`` overriding its defaults.

    Returns ``None`` for empty input.
    """
    prepared = prepare_tree_input(examples, num_features, key)
    return (
        None
        if prepared is None
        else fit_trees_on_prepared(prepared, algorithm, seed, **settings)
    )


def prepare_tree_input(
    examples: DataFrame, num_features: int, key: str
) -> DataFrame | None:
    """Build and checkpoint the input for the tree estimators, or return ``None`` if it is empty.

    The estimators sample by row position, so the examples are partitioned and sorted by their
    unique ``key``. The model then depends only on the data and the seed, not on the cluster.
    """
    num_rows = examples.count()
    if not num_rows:
        return None
    # Partition count and size grow together until partitions reach _MAX_ROWS_PER_TASK rows.
    num_partitions = math.ceil(
        max(math.sqrt(num_rows / _MIN_ROWS_PER_TASK) * 2, num_rows / _MAX_ROWS_PER_TASK)
    )
    return checkpoint_table(
        _estimator_input(
            examples.repartition(num_partitions, key).sortWithinPartitions(key),
            num_features,
        )
    )


def fit_trees_on_prepared(
    prepared: DataFrame, algorithm: str, seed: int = 0, **settings: Any
) -> TreeModel:
    """Fit a model like :func:`fit_trees` on the reusable output of :func:`prepare_tree_input`."""
    spec = ALGORITHMS[algorithm]
    return TreeModel(
        algorithm, spec.estimator(**spec.settings | settings, seed=seed).fit(prepared)
    )


def _estimator_input(examples: DataFrame, num_features: int) -> DataFrame:
    """Select ``label`` and ``features`` with ML metadata for the class and feature counts.

    This avoids a pass to infer each count, and keeps both classes even if one has no examples.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    features_metadata = {"ml_attr": {"num_attrs": num_features}}
    return examples.select(
        F.col("label").alias("label", metadata=label_metadata),
        array_to_vector("features").alias("features", metadata=features_metadata),
    )


def _transform(model: Any, vectors_df: DataFrame, **output_cols: str) -> DataFrame:
    """Apply ``model`` to the ``_vector`` column, adding only the requested output columns."""
    disabled_cols = dict.fromkeys(
        ["rawPredictionCol", "probabilityCol", "predictionCol"], ""
    )
    params = {"featuresCol": "_vector"} | disabled_cols | output_cols
    return model.transform(
        vectors_df, {model.getParam(name): value for name, value in params.items()}
    )
