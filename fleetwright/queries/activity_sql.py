"""The activity and tier queries in DuckDB SQL."""

from fleetwright.queries.fleet_sql import MONTHLY_MAINTENANCE, VEHICLE_ASSET
from fleetwright.queries.sql_parts import (
    to_decimal,
    divide_half_even,
    mean,
    month_index,
    rank_bin,
    stddev,
    total,
)

_ATTRIBUTES = "segment, model_year, city_id, purchase_price, fuel_type, brand"
_MONTHS_AGO = f"(2022 * 12 + 6 - {month_index('month')})"
_OBSERVED_MONTHS = f"""
SELECT *, {_MONTHS_AGO} AS months_ago FROM ({MONTHLY_MAINTENANCE})
WHERE month BETWEEN '2021-01' AND '2022-06'
"""

MONTHLY_ACTIVITY = f"""
SELECT vehicle_id, month, CASE WHEN month <= '2022-06' THEN 'observe' ELSE 'outcome' END AS period,
    {month_index("month")} AS month_idx, {_MONTHS_AGO} AS months_before_anchor, maintenance, {_ATTRIBUTES}
FROM ({MONTHLY_MAINTENANCE}) JOIN ({VEHICLE_ASSET}) USING (vehicle_id)
WHERE month BETWEEN '2021-01' AND '2023-02'
"""

RFM_FEATURES = f"""
SELECT vehicle_id, count(*) AS frequency, {total("maintenance")} AS monetary,
    {mean("maintenance")} AS avg_maintenance,
    max(maintenance) AS max_maintenance,
    coalesce({stddev("maintenance")}, 0) AS std_maintenance,
    CAST(min(months_ago) AS BIGINT) AS recency_months,
    CAST(max(months_ago) + 1 AS BIGINT) AS tenure_months,
    {divide_half_even("frequency", "tenure_months", 3)} AS active_density
FROM ({_OBSERVED_MONTHS}) GROUP BY vehicle_id
"""

_SPAN_AGGREGATES = ", ".join(
    f"count(*) FILTER ({predicate}) AS active_months_{name},"
    f" {total(f'CASE WHEN {predicate} THEN maintenance ELSE 0 END')} AS maint_{name}"
    for name, predicate in {
        "last3m": "month >= '2022-04'",
        "last6m": "month >= '2022-01'",
        "early9m": "month <= '2021-09'",
        "late9m": "month >= '2021-10'",
    }.items()
)

TREND_FEATURES = f"""
SELECT *,
    {divide_half_even(to_decimal("maint_late9m + 1"), to_decimal("maint_early9m + 1"), 3)} AS maint_trend_ratio,
    {divide_half_even("active_months_late9m + 1", "active_months_early9m + 1", 3)} AS active_trend_ratio
FROM (SELECT vehicle_id, {_SPAN_AGGREGATES} FROM ({_OBSERVED_MONTHS}) GROUP BY vehicle_id)
"""

ASSET_FEATURES = f"""
SELECT *, CAST(vehicle_id NOT IN (
        SELECT vehicle_id FROM ({MONTHLY_MAINTENANCE}) WHERE month BETWEEN '2022-07' AND '2023-02'
    ) AS INTEGER) AS churned
FROM ({RFM_FEATURES})
JOIN ({TREND_FEATURES}) USING (vehicle_id)
JOIN (SELECT vehicle_id, {_ATTRIBUTES} FROM ({VEHICLE_ASSET})) USING (vehicle_id)
"""

COHORT_SUMMARY = f"""
SELECT count(*) AS vehicles, sum(churned) / count(*) AS churn_rate FROM ({ASSET_FEATURES})
"""


def _describe_feature_sql(name: str) -> str:
    quartiles = ", ".join(
        f"{divide_half_even(to_decimal(f'quantile_cont({name}, 0.{percentile})'))} AS p{percentile}"
        for percentile in (25, 50, 75)
    )
    return f"""
    SELECT '{name}' AS feature, count(*) AS count, {mean(name)} AS mean, {stddev(name)} AS std,
        CAST(min({name}) AS DOUBLE) AS min, {quartiles}, CAST(max({name}) AS DOUBLE) AS max
    FROM features
    """


RFM_DESCRIBE = f"""
WITH features AS ({RFM_FEATURES})
{" UNION ALL ".join(map(_describe_feature_sql, ("recency_months", "frequency", "monetary")))}
"""


def _rfm_means_sql(scale: int) -> str:
    return f"""
    {mean("recency_months", scale)} AS avg_recency,
    {mean("frequency", scale)} AS avg_frequency,
    {mean("monetary", scale)} AS avg_monetary
    """


RFM_BY_CHURN = f"""
SELECT churned, count(*) AS vehicle_cnt, count(*) / sum(count(*)) OVER () AS cohort_share,
    {_rfm_means_sql(2)}
FROM ({ASSET_FEATURES}) GROUP BY churned
"""


def _with_tiers(features_sql: str, partition_clause: str = "") -> str:
    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_total, CASE
        WHEN r_score + f_score >= 6 AND m_score >= 3 THEN 'high_spend_active'
        WHEN r_score + f_score >= 6 THEN 'low_cost_healthy'
        WHEN m_score >= 3 THEN 'high_cost_dormant'
        ELSE 'low_activity_review' END AS asset_tier
    FROM (
        SELECT *,
            {rank_bin("recency_months DESC, vehicle_id", 4, partition_clause)} AS r_score,
            {rank_bin("frequency, vehicle_id", 4, partition_clause)} AS f_score,
            {rank_bin("monetary, vehicle_id", 4, partition_clause)} AS m_score
        FROM ({features_sql})
    )
    """


RFM_TIERS = f"""
SELECT vehicle_id, r_score, f_score, m_score, rfm_total, asset_tier
FROM ({_with_tiers(RFM_FEATURES)})
"""

TIER_PROFILE = f"""
SELECT asset_tier, count(*) AS vehicle_cnt, {_rfm_means_sql(3)}, {mean("churned", 3)} AS churn_rate
FROM ({_with_tiers(ASSET_FEATURES)}) GROUP BY asset_tier
"""

_ROLLING_FEATURES = f"""
SELECT anchor_month, vehicle_id,
    CAST({month_index("anchor_month")} - {month_index("max(month)")} AS BIGINT) AS recency_months,
    count(*) AS frequency, {total("maintenance")} AS monetary
FROM ({MONTHLY_MAINTENANCE})
JOIN (
    SELECT strftime(DATE '2022-06-01' + to_months(CAST(range AS INTEGER)), '%Y-%m') AS anchor_month
    FROM range(9)
) ON {month_index("anchor_month")} - {month_index("month")} BETWEEN 0 AND 17
GROUP BY anchor_month, vehicle_id
"""

ROLLING_RFM_SNAPSHOTS = _with_tiers(_ROLLING_FEATURES, "PARTITION BY anchor_month")

TIER_MIGRATION = f"""
WITH snapshots AS ({ROLLING_RFM_SNAPSHOTS}), moves AS (
    SELECT anchor_month, coalesce(earlier.asset_tier, 'absent') AS from_tier,
        coalesce(later.asset_tier, 'absent') AS to_tier, count(*) AS vehicle_cnt
    FROM snapshots later FULL JOIN (
        SELECT vehicle_id, asset_tier,
            strftime(CAST(anchor_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')
                AS anchor_month
        FROM snapshots
    ) earlier USING (anchor_month, vehicle_id)
    WHERE anchor_month BETWEEN '2022-07' AND '2023-02'
    GROUP BY 1, 2, 3
)
SELECT *, vehicle_cnt / sum(vehicle_cnt) OVER (PARTITION BY anchor_month, from_tier) AS from_share
FROM moves
"""
