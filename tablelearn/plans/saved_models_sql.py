"""DuckDB reference queries for :mod:`tablelearn.plans.saved_models`."""

from tablelearn.plans import feeds_sql as feeds

VALID_MODELS = """(
    SELECT * FROM saved_models
    WHERE len(weights) = CASE feed WHEN 'credit' THEN 47 WHEN 'deposit' THEN 64
            WHEN 'market' THEN 7 WHEN 'housing' THEN 13 WHEN 'auto' THEN 7 END
        AND len([w FOR w IN weights IF isfinite(w)]) = len(weights)
        AND isfinite(coalesce(intercept, 0)))"""


def _scoring_sql(kinds: str, *example_queries: str) -> str:
    return f"""(
    SELECT *, list_dot_product(weights, features) + coalesce(intercept, 0) AS margin,
        CASE kind WHEN 'logistic' THEN 1 / (1 + exp(-least(greatest(margin, -20), 20))) END
            AS probability
    FROM {VALID_MODELS} JOIN {feeds.union_all_sql(*example_queries)} USING (feed) WHERE kind IN ({kinds}))"""


SCORED_APPLICATIONS = _scoring_sql("'logistic'", feeds.CREDIT_EXAMPLES)
_CLASSIFIER_MARGINS = _scoring_sql(
    "'logistic', 'svm'",
    feeds.CREDIT_EXAMPLES,
    feeds.DEPOSIT_EXAMPLES,
    feeds.MARKET_EXAMPLES,
)

CLASSIFIER_SCORES = f"""
SELECT model_id, line_id, label, margin, probability, (margin > 0)::DOUBLE AS prediction
FROM {_CLASSIFIER_MARGINS}"""

RESIDUALS = f"""
SELECT model_id, line_id, label, margin AS prediction, label - margin AS residual
FROM {_scoring_sql("'linear'", feeds.HOUSING_EXAMPLES, feeds.AUTO_EXAMPLES)}"""

MODEL_RANKING = f"""
WITH ranked AS (
    SELECT model_id, feed, label, margin, probability + 1e-11 AS q,
        rank() OVER (PARTITION BY model_id ORDER BY margin)
            + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS r
    FROM {_CLASSIFIER_MARGINS}),
quality AS (
    SELECT model_id, feed, count(*) AS examples,
        avg(((margin > 0) <> (label = 1))::DOUBLE) AS error_rate,
        (sum(r * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS roc_area,
        avg(-ln(CASE label WHEN 1 THEN q ELSE 1 - q END)) AS log_loss
    FROM ranked GROUP BY model_id, feed)
SELECT *, log_loss IS NOT NULL AND row_number()
    OVER (PARTITION BY feed ORDER BY round(log_loss, 12) NULLS LAST, model_id) = 1 AS is_best
FROM quality"""

LOG_LOSS_GRADIENTS = f"""
SELECT model_id, feature AS slot, sum((probability - label) * x) AS weighted_sum,
    avg((probability - label) * x) AS gradient
FROM {feeds.explode_features_sql(SCORED_APPLICATIONS)} GROUP BY model_id, feature"""
