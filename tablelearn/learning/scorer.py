"""A fitted model bundled with the metadata needed to score new records from its feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.learning.linear import LinearModel
from tablelearn.learning.polynomial import polynomial_value
from tablelearn.operators.one_hot import FeatureLayout

Link = Literal["identity", "sigmoid", "clamped_sigmoid"]


class LayoutError(ValueError):
    """Raised when the input features do not match those the model was trained on."""


@dataclass(frozen=True)
class Scorer:
    """Applies a linear ``model`` to a feed's feature ``slots`` or their monomials up to ``degree``.

    ``shares`` and ``seed`` record the split fractions and random seed used in training.
    """

    feed: str
    slots: Sequence[str]
    model: LinearModel
    link: Link
    degree: int
    shares: Mapping[str, float]
    seed: int

    def require_layout(self, feed: str, layout: FeatureLayout) -> None:
        """Raise :class:`LayoutError` if the feed or feature layout differs from training."""
        if feed != self.feed:
            raise LayoutError(f"the model is for the {self.feed} feed, not for {feed}")
        if list(self.slots) != layout.names():
            raise LayoutError(
                f"the model's slots {self.slots} are not those of the {feed} feed"
            )

    def score(self, examples: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Add the ``prediction`` and the ``probability`` of class 1 (null for regression)."""
        if self.link != "identity":
            return self.model.estimate_probability(
                examples, layout, self.link == "clamped_sigmoid"
            )
        if self.degree == 1:
            prediction = F.expr(self.model.margin(layout))
        else:
            prediction = polynomial_value(self.model, self.degree)
        output_cols = {"probability": F.expr("double(NULL)"), "prediction": prediction}
        return examples.withColumns(output_cols)
