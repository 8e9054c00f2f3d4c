"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.score_logs`."""


def log_loss_sql(probability: str) -> str:
    """Return SQL for the per-row log loss."""
    clipped = f"least({probability} + 1e-11, 1 - 1e-11)"
    return f"-ln(CASE label WHEN 1 THEN {clipped} ELSE 1 - {clipped} END)"


# Filter NaN explicitly: DuckDB may skip the range check based on Parquet stats, which ignore NaN.
PROBABILITIES = """(
    SELECT * FROM class_scores
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""

_CURVE_POINTS_CTE = f"""
WITH counts AS (
    SELECT model_id, probability AS threshold, row_number() OVER down AS point_no,
        (sum(sum(label)) OVER down)::BIGINT AS tp, (sum(sum(1 - label)) OVER down)::BIGINT AS fp
    FROM {PROBABILITIES} GROUP BY model_id, probability
    WINDOW down AS (PARTITION BY model_id ORDER BY probability DESC)),
points AS (
    SELECT *, tp / (tp + fp) AS "precision",
        coalesce(tp / nullif(max(tp) OVER (PARTITION BY model_id), 0), 0) AS recall,
        coalesce(fp / nullif(max(fp) OVER (PARTITION BY model_id), 0), 0) AS fpr
    FROM counts)"""

CLASSIFICATION_ERRORS = """
SELECT model_id, count(*) AS examples, count(*) FILTER (prediction <> label) AS errors,
    errors / examples AS error_rate
FROM class_scores WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY model_id"""

LOG_LOSSES = f"""
SELECT model_id, count(*) AS examples, avg(label) AS positive_share,
    avg({log_loss_sql("probability")}) AS log_loss, avg({log_loss_sql("mean_label")}) AS baseline_log_loss
FROM (SELECT *, avg(label) OVER (PARTITION BY model_id) AS mean_label FROM {PROBABILITIES})
GROUP BY model_id"""

THRESHOLD_METRICS = f"""{_CURVE_POINTS_CTE}
SELECT model_id, threshold, tp AS true_positives, fp AS false_positives, "precision", recall,
    if(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
    if(tp = 0, 0, 1.25 * "precision" * recall / (0.25 * "precision" + recall)) AS f_half
FROM points"""

ROC_CURVES = f"""{_CURVE_POINTS_CTE}
SELECT model_id, point_no, threshold, fpr, recall AS tpr FROM points
UNION ALL SELECT model_id, 0, NULL, 0, 0 FROM points GROUP BY model_id
UNION ALL SELECT model_id, count(*) + 1, NULL, 1, 1 FROM points GROUP BY model_id"""

PRECISION_RECALL_CURVES = f"""{_CURVE_POINTS_CTE}
SELECT model_id, point_no, threshold, recall, "precision" FROM points
UNION ALL SELECT model_id, 0, NULL, 0, 1 FROM points GROUP BY model_id"""

CURVE_AREAS = f"""{_CURVE_POINTS_CTE}
SELECT model_id, max(tp) AS positives, max(fp) AS negatives,
    sum((fpr - fpr_before) * (recall + recall_before) / 2)
        + (1 - max(fpr)) * (1 + max(recall)) / 2 AS roc_area,
    sum((recall - recall_before) * ("precision" + coalesce(precision_before, 1)) / 2) AS pr_area,
    sum((recall - recall_before) * ("precision" + coalesce(precision_before, "precision")) / 2)
        AS pr_area_flat_start
FROM (SELECT *, lag(fpr, 1, 0) OVER down AS fpr_before,
          lag(recall, 1, 0) OVER down AS recall_before,
          lag("precision") OVER down AS precision_before
      FROM points WINDOW down AS (PARTITION BY model_id ORDER BY point_no))
GROUP BY model_id"""

_SUMS_OF_SQUARES_SUBQUERY = """(
    SELECT model_id, count(*) AS examples, sum(label ** 2) AS label_ss,
        sum((label - prediction) ** 2) AS residual_ss,
        if(min(label) = max(label), 0, sum((label - mean_label) ** 2)) AS total_ss,
        sum((prediction - mean_label) ** 2) AS explained_ss,
        sum(if(isfinite(weight), weight, 1) * (label - prediction) ** 2) AS weighted_residual_ss,
        avg(abs(label - prediction)) AS mae
    FROM (SELECT *, avg(label) OVER (PARTITION BY model_id) AS mean_label
          FROM regression_scores WHERE isfinite(label) AND isfinite(prediction))
    GROUP BY model_id)"""

REGRESSION_ERRORS = f"""
SELECT model_id, examples, mae, residual_ss / examples AS mse, sqrt(mse) AS rmse,
    1 - residual_ss / nullif(total_ss, 0) AS r2, explained_ss / examples AS explained_variance
FROM {_SUMS_OF_SQUARES_SUBQUERY}"""

SUMS_OF_SQUARES = f"""
SELECT s.* EXCLUDE (mae), examples - len(weights) - (intercept IS NOT NULL)::INT AS dof,
    CASE WHEN dof > 0 THEN weighted_residual_ss / dof END AS sigma2
FROM {_SUMS_OF_SQUARES_SUBQUERY} s LEFT JOIN saved_models USING (model_id)"""
