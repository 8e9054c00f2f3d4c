"""Linear models and their SQL scoring expressions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.numeric import (
    clamped_sigmoid,
    dot,
    double_literal,
    double_array_literal,
    sigmoid,
)
from tablelearn.operators.metrics import with_residual
from tablelearn.operators.one_hot import FeatureLayout

# SQL expression that appends the label to the features, as the fitting routines expect.
LABELLED_VECTOR_SQL = "concat(features, array(label))"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and an intercept.

    The methods read the ``features`` column. When a ``layout`` is provided, they read its compact
    columns instead, which is several times faster.
    """

    weights: tuple[float, ...]
    intercept: float = 0.0

    @classmethod
    def of(cls, weights: Iterable[float], intercept: float = 0.0) -> LinearModel:
        """Build a model, converting numeric values such as NumPy scalars to Python floats."""
        return cls(tuple(map(float, weights)), float(intercept))

    def margin(self, layout: FeatureLayout | None = None) -> str:
        """Return SQL for the dot product of the weights and features, plus the intercept."""
        weights = double_array_literal(self.weights)
        dot_product = layout.dot(weights) if layout else dot(weights, "features")
        return f"({dot_product} + {double_literal(self.intercept)})"

    def classify(
        self, examples: DataFrame, layout: FeatureLayout | None = None
    ) -> DataFrame:
        """Add the margin as ``score``, and a ``prediction`` of 1 if it is positive, else 0."""
        scored_df = examples.withColumn("score", F.expr(self.margin(layout)))
        return scored_df.withColumn("prediction", F.expr("CAST(score > 0 AS DOUBLE)"))

    def estimate_probability(
        self,
        examples: DataFrame,
        layout: FeatureLayout | None = None,
        clamp: bool = False,
    ) -> DataFrame:
        """Add the logistic ``probability`` of class 1, and a ``prediction`` of 1 above 0.5."""
        link = clamped_sigmoid if clamp else sigmoid
        scored_df = examples.withColumn(
            "probability", F.expr(link(self.margin(layout)))
        )
        return scored_df.withColumn(
            "prediction", F.expr("CAST(probability > 0.5D AS DOUBLE)")
        )

    def regress(
        self, examples: DataFrame, layout: FeatureLayout | None = None
    ) -> DataFrame:
        """Add the margin as ``prediction``, and the ``residual``."""
        return with_residual(
            examples.withColumn("prediction", F.expr(self.margin(layout)))
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted model and its training summary. ``rmse`` and ``r2`` are set only for regression.

    ``out_of_range`` lists features given weight 0 because their squares do not fit in a double.
    """

    model: LinearModel
    examples: int
    iterations: int
    objective_history: tuple[float, ...] | None = None
    rmse: float | None = None
    r2: float | None = None
    out_of_range: tuple[int, ...] | None = None

    @classmethod
    def without_examples(cls, num_features: int) -> LinearFit:
        """Return the fit for an empty training set: a model whose margin is always 0."""
        return cls(LinearModel((0.0,) * num_features), examples=0, iterations=0)

    def facts(self) -> dict[str, Any]:
        """Return the model and training summary as a flat dict for reporting."""
        summary = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        return summary.pop("model") | summary
