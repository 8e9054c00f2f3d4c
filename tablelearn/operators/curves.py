"""Exact ROC and precision-recall curves for multiple binary classifiers at once.

A row is predicted positive if its score is at or above the threshold. Rates with a zero
denominator are 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablelearn.functions.numeric import double_literal, safe_divide
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.running import with_running_totals
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import checkpoint_table, pin_measuring

# Default F-measures, as a mapping from column name to beta.
F_MEASURES = {"f1": 1.0, "f_half": 0.5}

# Bins per unit of log odds. The log odds of doubles span about 800, which bounds the bin count.
_BINS_PER_LOGIT = 128
_LABEL_COUNTS = {"ones": "count_if(label = 1)", "zeros": "count_if(label = 0)"}
_RATES = (
    f"{safe_divide('running_ones', 'total_ones')} AS recall",
    f"{safe_divide('running_zeros', 'total_zeros')} AS fpr",
)


@dataclass(frozen=True)
class ClassificationCurves:
    """Per-group confusion counts at each distinct score, and the metrics derived from them."""

    points: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls, scores: DataFrame, score: str, by: Sequence[str] = ()
    ) -> ClassificationCurves:
        """Build curves from the non-null ``score`` and the 0/1 ``label``, grouped by ``by``."""
        scored = scores.selectExpr(*by, f"{score} AS threshold", "label")
        label_counts = aggregate_by(scored, [*by, "threshold"], **_LABEL_COUNTS)
        # The score dominates the row size, so only its negation is stored and shuffled.
        label_counts = label_counts.selectExpr(
            *by, *_LABEL_COUNTS, "-threshold AS descending"
        )
        cumulative = with_running_totals(
            label_counts, by, ["descending"], ones="ones", zeros="zeros", points="1L"
        )
        precision = "running_ones / (running_ones + running_zeros) AS precision"
        points = cumulative.selectExpr(
            "*", "-descending AS threshold", precision, *_RATES
        )
        return cls(points, tuple(by))

    def pinned(self) -> ClassificationCurves:
        """Return a checkpointed copy, so multiple reports can reuse the computed curves."""
        return replace(self, points=checkpoint_table(self.points))

    def thresholds(self, f_measures: Mapping[str, float] = F_MEASURES) -> DataFrame:
        """Return the counts, precision, recall and F-measures at each threshold."""
        return self.points.selectExpr(
            *self.by,
            "threshold",
            "running_ones AS true_positives",
            "running_zeros AS false_positives",
            "precision",
            "recall",
            *(f"{_f_measure_sql(beta)} AS {name}" for name, beta in f_measures.items()),
        )

    def roc(self) -> DataFrame:
        """Return the ROC curve as ``(point_no, threshold, fpr, tpr)``, from (0, 0) to (1, 1)."""
        return _add_roc_endpoints(self.points, self.by)

    def precision_recall(self) -> DataFrame:
        """Return the PR curve as ``(point_no, threshold, recall, precision)``, from (0, 1)."""
        start = "array(struct(0L AS point_no, NULL AS threshold, 0D AS recall, 1D AS precision))"
        point = (
            "array(struct(running_points AS point_no, threshold, recall, precision))"
        )
        return self.points.selectExpr(
            *self.by,
            f"inline(if(running_points = 1, concat({start}, {point}), {point}))",
        )

    def areas(self, **aggregations: str) -> DataFrame:
        """Compute the label counts and the area under each curve, using the trapezoidal rule.

        ``pr_area_flat_start`` starts the precision-recall curve at the first threshold's precision
        instead of at 1, matching Spark's evaluator. Extra ``aggregations`` can reference each
        ``threshold`` and the counts of ``ones`` and ``zeros`` with exactly that score.
        """
        prev_positives = "(running_ones - ones)"
        prev_precision = (
            f"try_divide({prev_positives}, {prev_positives} + running_zeros - zeros)"
        )
        recall_step = safe_divide("ones", "total_ones")

        def pr_area_sql(initial_precision: str) -> str:
            return f"sum({recall_step} * (precision + coalesce({prev_precision}, {initial_precision})) / 2)"

        roc_area = (
            f"sum({safe_divide('zeros', 'total_zeros')} * (recall - {recall_step} / 2))"
        )
        return aggregate_by(
            self.points,
            self.by,
            positives="sum(ones)",
            negatives="sum(zeros)",
            roc_area=f"if(sum(zeros) = 0, 1D, {roc_area})",
            pr_area=pr_area_sql("1D"),
            pr_area_flat_start=pr_area_sql("precision"),
            **aggregations,
        )


def downsample_roc_curves(
    scores: DataFrame, by: Sequence[str] = (), num_segments: int = 100
) -> DataFrame:
    """Return at most ``2 * num_segments + 2`` exact ROC points for each group with both labels.

    ``fpr + tpr`` increases from 0 to 2 along a curve. That range is split into equal segments, and
    the first and last point of each are kept. Interpolation never skips more than one segment, so
    the AUC error is less than ``1 / (2 * num_segments)``.

    The points come from a fine-grained histogram of ``probability``, which needs one scan and no
    sort. If any bins span more than one segment, a second scan splits only those bins.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    log_odds = "coalesce(ln(probability) - ln(1 - probability), if(probability = 1, 1e3, -1e3))"
    binned = scores.selectExpr("*", f"floor({_BINS_PER_LOGIT} * {log_odds}) AS bin")
    bin_span = (
        f"{safe_divide('ones', 'total_ones')} + {safe_divide('zeros', 'total_zeros')}"
    )
    is_coarse = f"NOT is_tie AND {bin_span} > {double_literal(2 / num_segments)}"
    points, metrics = pin_measuring(
        _compute_bin_rates(binned, by, partition_clause),
        coarse=f"count_if({is_coarse})",
    )
    if metrics["coarse"]:
        fine_bins = LookupTable.of(
            points.where(f"NOT ({is_coarse})").select(*by, "bin", "threshold")
        )
        quantised = fine_bins.attach(binned, [*by, "bin"])
        points = ClassificationCurves.of(
            quantised, "coalesce(threshold, probability)", by
        ).points

    segment_id = f"least(floor((fpr + recall) * {num_segments} / 2), {num_segments - 1}) AS stretch"
    first_point = (
        "struct(max(threshold) AS threshold, min(fpr) AS fpr, min(recall) AS recall)"
    )
    last_point = (
        "struct(min(threshold) AS threshold, max(fpr) AS fpr, max(recall) AS recall)"
    )
    endpoints = aggregate_by(
        points.where("total_ones > 0 AND total_zeros > 0").selectExpr("*", segment_id),
        [*by, "stretch"],
        ends=f"array_distinct(array({first_point}, {last_point}))",
    )
    numbered = endpoints.selectExpr(*by, "inline(ends)").selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY threshold DESC) AS running_points",
        f"count(1) OVER ({partition_clause}) AS total_points",
    )
    return _add_roc_endpoints(numbered, by)


def _compute_bin_rates(
    binned: DataFrame, by: Sequence[str], partition_clause: str
) -> DataFrame:
    """Compute the exact recall and false positive rate at each bin's minimum probability."""
    bins = aggregate_by(
        binned,
        [*by, "bin"],
        threshold="min(probability)",
        is_tie="min(probability) = max(probability)",
        **_LABEL_COUNTS,
    )
    return bins.selectExpr(
        "*",
        *(
            f"sum({c}) OVER ({partition_clause} ORDER BY bin DESC) AS running_{c}"
            for c in _LABEL_COUNTS
        ),
        *(f"sum({c}) OVER ({partition_clause}) AS total_{c}" for c in _LABEL_COUNTS),
    ).selectExpr("*", *_RATES)


def _f_measure_sql(beta: float) -> str:
    beta_sq = double_literal(beta**2)
    return safe_divide(
        f"(1 + {beta_sq}) * precision * recall", f"{beta_sq} * precision + recall"
    )


def _add_roc_endpoints(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit (0, 0) with the first point and (1, 1) with the last, scanning the points only once."""

    def endpoint_sql(condition: str, point_no: str, rate: str) -> str:
        fields = (
            f"{point_no} AS point_no, NULL AS threshold, {rate} AS fpr, {rate} AS tpr"
        )
        return f"if({condition}, array(struct({fields})), array())"

    start = endpoint_sql("running_points = 1", "running_points - 1", "0D")
    point = "array(struct(running_points AS point_no, threshold, fpr, recall AS tpr))"
    end = endpoint_sql("running_points = total_points", "running_points + 1", "1D")
    return points.selectExpr(*by, f"inline(concat({start}, {point}, {end}))")
