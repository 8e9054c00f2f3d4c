"""Dataset definitions that convert labelled feeds to ``(line_id, label, features)`` examples."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.one_hot import CategoricalField, FeatureLayout, NumericField
from tablelearn.operators.rows import deduplicate_with_counts
from tablelearn.operators.sampling import (
    TRAIN_TEST_RATIOS,
    TRAIN_VALIDATION_TEST_RATIOS,
)
from tablelearn.runtime.scratch import checkpoint_table
from tablelearn.sources import feeds
from tablelearn.sources.delimited import Feed, null_if_invalid


@dataclass(frozen=True)
class Dataset:
    """A feed, its feature layout, and the SQL that derives the label from ``label_field``.

    If ``learn_from_distinct`` is set, lines that encode to the same example are deduplicated for
    training. ``shares`` holds the split ratios used by the dataset's jobs.
    """

    feed: Feed
    label_field: str
    label: str
    layout: FeatureLayout
    learn_from_distinct: bool = False
    shares: Mapping[str, float] = field(
        default_factory=TRAIN_VALIDATION_TEST_RATIOS.copy
    )

    def with_optional_label(self) -> Dataset:
        """Return a copy for scoring that parses invalid labels as null."""
        nullable_label = {
            self.label_field: null_if_invalid(self.feed.fields[self.label_field])
        }
        return replace(
            self, feed=replace(self.feed, fields=self.feed.fields | nullable_label)
        )

    def lines(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the feed's raw lines from a data folder."""
        return feeds.read_feed(spark, folder, self.feed)

    def compact(self, lines: DataFrame) -> DataFrame:
        """Return one row per valid line, with its features in the layout's compact form."""
        return self._encoded(self.feed.records(lines))

    def checked(self, lines: DataFrame) -> DataFrame:
        """Like :meth:`compact`, but keep invalid lines and include their ``rejection``."""
        return self._encoded(self.feed.checked(lines), "rejection")

    def examples(self, lines: DataFrame) -> DataFrame:
        """Return one example per valid line."""
        return self.with_features(self.compact(lines))

    def training_examples(self, lines: DataFrame, pinned: bool = False) -> DataFrame:
        """Return the training examples. Set ``pinned`` to checkpoint them for repeated reads."""
        compact_df = self.for_training(self.compact(lines))
        return self.with_features(
            checkpoint_table(compact_df) if pinned else compact_df
        )

    def for_training(self, compact_df: DataFrame) -> DataFrame:
        """Return the compact rows, deduplicated if ``learn_from_distinct`` is set."""
        if not self.learn_from_distinct:
            return compact_df
        return deduplicate_with_counts(compact_df, "line_id").drop("copies")

    def with_features(self, compact_df: DataFrame) -> DataFrame:
        """Add dense ``features`` alongside the compact columns; Spark prunes the unused form."""
        return compact_df.selectExpr("*", f"{self.layout.dense()} AS features")

    def _encoded(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        return self.layout.compact(
            records, "line_id", f"double({self.label}) AS label", *extra_columns
        )


# Feature layout for credit applications. An approval ("+") is class 0.
CREDIT = Dataset(
    feed=feeds.CREDIT_FEED,
    label_field="decision",
    label="decision = '-'",
    layout=FeatureLayout(
        width=47,
        fields=[
            CategoricalField("masked_0", 0, "b a".split()),
            NumericField("age", 2),
            NumericField("debt", 3),
            CategoricalField("masked_3", 4, "u y l t".split()),
            CategoricalField("masked_4", 8, "g p gg".split()),
            CategoricalField("masked_5", 11, "c d cc i j k m r q w x e aa ff".split()),
            CategoricalField("masked_6", 25, "v h bb j n z dd ff o".split()),
            NumericField("years_employed", 34),
            CategoricalField("masked_8", 35, "t f".split()),
            CategoricalField("masked_9", 37, "t f".split()),
            NumericField("credit_score", 39),
            CategoricalField("masked_11", 40, "t f".split()),
            CategoricalField("masked_12", 42, "g p s".split()),
            NumericField("zip_code", 45),
            NumericField("income", 46),
        ],
    ),
    learn_from_distinct=True,
)

# Feature layout for bank marketing calls. A subscription ("yes") is class 0.
DEPOSIT = Dataset(
    feed=feeds.DEPOSIT_FEED,
    label_field="answer",
    label="answer = 'no'",
    layout=FeatureLayout(
        width=64,
        fields=[
            NumericField("age", 0),
            CategoricalField(
                "job",
                1,
                "admin. blue-collar entrepreneur housemaid management retired self-employed "
                "services student technician unemployed unknown".split(),
            ),
            CategoricalField("marital", 13, "divorced married single unknown".split()),
            CategoricalField(
                "education",
                17,
                "basic.4y basic.6y basic.9y high.school illiterate professional.course "
                "university.degree unknown".split(),
            ),
            CategoricalField("in_default", 25, "no yes unknown".split()),
            NumericField("balance", 28),
            CategoricalField("housing", 29, "no yes unknown".split()),
            CategoricalField("loan", 32, "no yes unknown".split()),
            CategoricalField("contact", 35, "cellular telephone".split()),
            NumericField("contact_day", 37),
            CategoricalField(
                "contact_month",
                38,
                "jan feb mar apr may jun jul aug sep oct nov dec".split(),
            ),
            NumericField("duration", 50),
            NumericField("campaign", 51),
            NumericField("pdays", 52),
            NumericField("previous", 53),
            CategoricalField("poutcome", 54, "failure nonexistent success".split()),
            *(
                NumericField(name, slot)
                for slot, name in enumerate(feeds.ECONOMIC_INDICATORS, start=57)
            ),
        ],
    ),
    learn_from_distinct=True,
    shares=TRAIN_TEST_RATIOS,
)

MARKET = Dataset(
    feeds.MARKET_FEED,
    "direction",
    "contains(direction, 'Up')",
    FeatureLayout.of_numbers(feeds.MARKET_FEATURES),
)
HOUSING = Dataset(
    feeds.HOUSING_FEED, "medv", "medv", FeatureLayout.of_numbers(feeds.HOUSING_FEATURES)
)
AUTO = Dataset(
    feeds.AUTO_FEED, "mpg", "mpg", FeatureLayout.of_numbers(feeds.AUTO_FEATURES)
)
