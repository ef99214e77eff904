"""The churn queries that need no fitted model, in DuckDB SQL."""

from fleetwright.queries.activity_sql import ASSET_FEATURES
from fleetwright.queries.sql_parts import (
    to_decimal,
    divide_half_even,
    rank_bin,
    round_half_even,
)

_RULE_SCORES = f"""
SELECT vehicle_id, churned, 1000 * (recency_months + 1)
    / (1000 * (recency_months + 1 + frequency) + floor(greatest(monetary, 0))) AS score
FROM ({ASSET_FEATURES})
"""

CLASSIFICATION_METRICS = f"""
WITH ranked AS (
    SELECT *,
        2 * rank() OVER (ORDER BY score) + count(*) OVER (PARTITION BY score) - 1 AS twice_rank
    FROM ({_RULE_SCORES})
), counts AS (
    SELECT count(*) FILTER (churned = 1 AND score >= 0.5) AS tp,
        count(*) FILTER (churned = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (churned = 1 AND score < 0.5) AS fn,
        count(*) FILTER (churned = 0 AND score < 0.5) AS tn,
        sum(twice_rank * churned) AS twice_ranks
    FROM ranked
)
SELECT tp, fp, fn, tn,
    {divide_half_even("twice_ranks - (tp + fn) * (tp + fn + 1)", "2 * (tp + fn) * (fp + tn)", 3)} AS auc,
    coalesce({divide_half_even("tp + tn", "tp + fp + fn + tn", 3)}, 0) AS accuracy,
    coalesce({divide_half_even("tp", "tp + fp", 3)}, 0) AS precision,
    coalesce({divide_half_even("tp", "tp + fn", 3)}, 0) AS recall,
    coalesce({divide_half_even("2 * tp", "2 * tp + fp + fn", 3)}, 0) AS f1
FROM counts
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT score AS threshold, sum(1 - churned) AS stayed, sum(churned) AS gone
    FROM ({_RULE_SCORES}) GROUP BY score
    UNION ALL SELECT NULL, 0, 0
)
SELECT row_number() OVER downwards - 1 AS point, threshold,
    sum(stayed) OVER downwards / nullif(sum(stayed) OVER (), 0) AS fpr,
    sum(gone) OVER downwards / nullif(sum(gone) OVER (), 0) AS tpr
FROM steps WINDOW downwards AS (ORDER BY threshold DESC NULLS FIRST)
"""

DECILE_LIFT = f"""
WITH deciles AS (
    SELECT decile, count(*) AS vehicles, CAST(sum(churned) AS BIGINT) AS churned,
        {round_half_even("avg(score)", 3)} AS avg_prob,
        {divide_half_even("sum(churned)", "count(*)", 3)} AS churn_rate
    FROM (SELECT *, {rank_bin("score DESC, vehicle_id", 10)} AS decile FROM ({_RULE_SCORES}))
    GROUP BY decile
)
SELECT * EXCLUDE (everyone, leavers),
    {divide_half_even(to_decimal("churn_rate") + " * everyone", "leavers")} AS lift,
    {divide_half_even("sum(churned) OVER (ORDER BY decile)", "leavers", 3)} AS cum_capture_rate
FROM (
    SELECT *, CAST(sum(vehicles) OVER () AS BIGINT) AS everyone, sum(churned) OVER () AS leavers
    FROM deciles
)
"""

CAPTURE_AT_K = f"""
SELECT max(churn_rate) FILTER (decile = 1) AS top_decile_rate,
    max(lift) FILTER (decile = 1) AS top_decile_lift,
    max(cum_capture_rate) FILTER (decile <= 3) AS top30_capture
FROM ({DECILE_LIFT})
"""

CHURN_MODEL_INPUT = f"""
SELECT vehicle_id, recency_months, frequency, ln(1 + monetary) AS log_monetary, avg_maintenance,
    max_maintenance, 2022 - model_year AS vehicle_age, purchase_price, city_fleet_size,
    tenure_months, active_density, std_maintenance, active_months_last3m, active_months_last6m,
    maint_last3m, maint_last6m, maint_trend_ratio, active_trend_ratio,
    coalesce(segment, 'Unknown') AS segment, coalesce(fuel_type, 'Unknown') AS fuel_type, churned
FROM (SELECT *, count(*) OVER (PARTITION BY city_id) AS city_fleet_size FROM ({ASSET_FEATURES}))
WHERE monetary > -1 AND model_year IS NOT NULL AND city_id IS NOT NULL
    AND maint_trend_ratio IS NOT NULL
"""
