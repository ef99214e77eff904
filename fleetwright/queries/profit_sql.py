"""DuckDB SQL for the profit queries."""

from fleetwright.queries.fleet_sql import (
    CITY_PARKING_TIERS,
    SEGMENT_RENT_BENCHMARK,
    VEHICLE_ASSET,
    VEHICLE_MASTER,
    VEHICLE_MONTHLY_TCO,
)
from fleetwright.queries.sql_parts import to_decimal, divide_half_even, mean, total

VEHICLE_MONTHLY_PROFIT = f"""
WITH capped AS (
    SELECT tco.*, {to_decimal("quantile_cont(maintenance, 0.99) OVER ()")} AS cap,
        {to_decimal("median_monthly_rent * 0.65")} AS revenue
    FROM ({VEHICLE_MONTHLY_TCO}) tco LEFT JOIN ({SEGMENT_RENT_BENCHMARK}) USING (segment)
), costed AS (
    SELECT *, least({to_decimal("maintenance")}, cap) AS kept,
        {to_decimal("depreciation + insurance + parking")} + kept AS cost
    FROM capped
)
SELECT * EXCLUDE (cap, revenue, kept, cost),
    CAST(kept AS DOUBLE) AS maintenance_capped,
    CAST(cost AS DOUBLE) AS total_cost_capped,
    CAST(cap AS DOUBLE) AS maintenance_cap,
    CAST(revenue AS DOUBLE) AS est_monthly_revenue,
    CAST(revenue - cost AS DOUBLE) AS est_monthly_profit
FROM costed
"""

SEGMENT_PROFITABILITY = f"""
SELECT *, {divide_half_even(to_decimal("avg_est_profit"), to_decimal("avg_est_revenue"), 3)} AS profit_margin,
    coalesce(avg_est_profit < 0, false) AS is_loss
FROM (
    SELECT segment, count(DISTINCT vehicle_id) AS vehicle_cnt, count(*) AS record_cnt,
        {mean("depreciation")} AS avg_depreciation,
        {mean("maintenance_capped")} AS avg_maintenance,
        {mean("total_cost_capped")} AS avg_total_cost,
        {mean("est_monthly_revenue")} AS avg_est_revenue,
        {mean("est_monthly_profit")} AS avg_est_profit
    FROM ({VEHICLE_MONTHLY_PROFIT}) WHERE est_monthly_revenue IS NOT NULL GROUP BY segment
)
"""

CITY_PROFITABILITY = f"""
SELECT city_id, count(DISTINCT vehicle_id) AS vehicle_cnt,
    {mean("maintenance_capped")} AS avg_maintenance,
    {mean("total_cost_capped")} AS avg_total_cost,
    {mean("est_monthly_profit")} AS avg_est_profit
FROM ({VEHICLE_MONTHLY_PROFIT}) WHERE city_id IS NOT NULL GROUP BY city_id
"""

PROFIT_EXTREMES = f"""
SELECT * FROM (
    SELECT first(segment ORDER BY avg_est_profit DESC, segment) AS best_segment,
        max(avg_est_profit) AS best_segment_profit,
        first(profit_margin ORDER BY avg_est_profit DESC, segment) AS best_segment_margin,
        first(segment ORDER BY avg_est_profit, segment) AS worst_segment,
        min(avg_est_profit) AS worst_segment_profit
    FROM ({SEGMENT_PROFITABILITY}) WHERE avg_est_profit IS NOT NULL
) POSITIONAL JOIN (
    SELECT first(city_id ORDER BY avg_est_profit DESC, city_id) AS best_city_id,
        max(avg_est_profit) AS best_city_profit,
        first(city_id ORDER BY avg_est_profit, city_id) AS worst_city_id,
        min(avg_est_profit) AS worst_city_profit
    FROM ({CITY_PROFITABILITY}) WHERE avg_est_profit IS NOT NULL
)
"""

SEGMENT_COST_BREAKDOWN = f"""
SELECT *, CAST({to_decimal("avg_insurance + avg_parking")} AS DOUBLE) AS avg_other
FROM (
    SELECT segment,
        {mean("depreciation")} AS avg_depreciation,
        {mean("maintenance_capped")} AS avg_maintenance,
        {mean("insurance")} AS avg_insurance,
        {mean("parking")} AS avg_parking
    FROM ({VEHICLE_MONTHLY_PROFIT}) WHERE est_monthly_revenue IS NOT NULL GROUP BY segment
)
"""

SEGMENT_CITY_PROFITABILITY = f"""
SELECT city_id, segment, tier, count(DISTINCT vehicle_id) AS vehicle_cnt, count(*) AS record_cnt,
    count(DISTINCT vehicle_id) / sum(count(DISTINCT vehicle_id)) OVER (PARTITION BY city_id)
        AS fleet_share,
    {total("total_cost_capped")} / count(*) AS avg_total_cost,
    {total("est_monthly_profit")} / count(*) AS avg_est_profit,
    {total("est_monthly_profit")} / nullif({total("est_monthly_revenue")}, 0) AS profit_margin
FROM ({VEHICLE_MONTHLY_PROFIT})
JOIN (SELECT city_id, tier FROM ({CITY_PARKING_TIERS})) USING (city_id)
WHERE est_monthly_profit IS NOT NULL
GROUP BY city_id, segment, tier
"""

VEHICLE_COST_AUDIT = f"""
SELECT vehicle_id, segment, count(*) AS active_months,
    count(*) FILTER (maintenance > maintenance_cap) AS capped_months,
    count(*) FILTER (est_monthly_profit < 0) AS loss_months,
    {total("maintenance")} AS total_maintenance,
    max(maintenance) AS max_maintenance,
    CAST({to_decimal("median(maintenance)")} AS DOUBLE) AS median_maintenance,
    {total("maintenance - maintenance_capped")} AS excess_maintenance
FROM ({VEHICLE_MONTHLY_PROFIT})
WHERE segment = (
    SELECT first(segment ORDER BY avg_est_profit, segment)
    FROM ({SEGMENT_PROFITABILITY}) WHERE avg_est_profit IS NOT NULL
)
GROUP BY vehicle_id, segment
"""

SCENARIO_SENSITIVITY = f"""
WITH months AS (
    SELECT *, quantile_cont(maintenance, [0.95, 0.99, 1.0]) OVER () AS caps
    FROM ({VEHICLE_MONTHLY_TCO})
), by_cap AS (
    SELECT *, unnest([95, 99, 100]) AS cap_percentile, unnest(caps) AS cap
    FROM months
    JOIN (SELECT vehicle_id, purchase_price FROM ({VEHICLE_ASSET})) USING (vehicle_id)
    JOIN ({SEGMENT_RENT_BENCHMARK}) USING (segment)
), by_life AS (
    SELECT *, unnest([48, 60, 72]) AS life_months FROM by_cap
), scenarios AS (
    SELECT segment, median_monthly_rent, life_months, cap_percentile,
        {divide_half_even(to_decimal("purchase_price") + " * 65", "100::BIGINT * life_months")}
            + insurance + parking + least(maintenance, cap) AS cost,
        unnest([50, 65, 80]) AS utilisation_pct
    FROM by_life
)
SELECT utilisation_pct, life_months, cap_percentile, segment, count(*) AS record_cnt,
    {total("cost")} / count(*) AS avg_total_cost,
    {total("median_monthly_rent * utilisation_pct / 100 - cost")} / count(*) AS avg_est_profit,
    avg_est_profit < 0 AS is_loss,
    avg_total_cost / nullif(max(median_monthly_rent), 0) AS break_even_utilisation
FROM scenarios WHERE cost IS NOT NULL AND median_monthly_rent IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

VEHICLE_LIFETIME_PROFIT = f"""
WITH profit AS ({VEHICLE_MONTHLY_PROFIT}), rates AS (
    SELECT DISTINCT vehicle_id, depreciation, insurance, parking, est_monthly_revenue AS revenue
    FROM profit
), held AS (
    SELECT vehicle_id, segment, disposed, purchase_price, strftime(unnest(generate_series(
        date_trunc('month', purchase_date),
        CASE WHEN disposed THEN last_invoice_date ELSE DATE '2023-02-01' END,
        INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM ({VEHICLE_MASTER})
), costed AS (
    SELECT held.*, rates.* EXCLUDE (vehicle_id), coalesce(maintenance_capped, 0) AS spent,
        sum({to_decimal("revenue - rates.insurance - rates.parking")} - {to_decimal("spent")})
            OVER (PARTITION BY vehicle_id ORDER BY month) AS earned
    FROM held JOIN rates USING (vehicle_id) LEFT JOIN profit USING (vehicle_id, month)
)
SELECT vehicle_id, segment, disposed, count(*) AS held_months,
    {total("depreciation")} AS depreciation, {total("insurance")} AS insurance,
    {total("spent")} AS maintenance, {total("parking")} AS parking,
    {total("revenue")} AS est_revenue,
    {total("revenue - depreciation - insurance - parking - spent")} AS est_profit,
    min(month) FILTER (earned >= {to_decimal("purchase_price")}) AS payback_month
FROM costed GROUP BY vehicle_id, segment, disposed
"""
