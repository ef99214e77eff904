"""The vehicle, city and cost queries in DuckDB SQL."""

from fleetwright.queries.sql_parts import (
    to_decimal,
    finite_or_null,
    divide_half_even,
    mean,
)

_PRICE = finite_or_null("rental_price_per_day")
_AMOUNT = finite_or_null("grand_total")

_EARLIEST_ATTRIBUTES = ", ".join(
    f"first({column} ORDER BY invoice_date NULLS LAST, invoice_id, {column})"
    f" FILTER ({column} IS NOT NULL) AS {column}"
    for column in ("brand", "model", "segment", "fuel_type", "model_year", "city_id")
)

VEHICLE_MASTER = f"""
SELECT * EXCLUDE (first_day, last_day),
    CAST(CASE WHEN model_year IS NOT NULL THEN
        CASE upper(segment) WHEN 'A' THEN 16000 WHEN 'B' THEN 20000 WHEN 'C' THEN 25000
            WHEN 'D' THEN 32000 WHEN 'E' THEN 45000 WHEN 'F' THEN 60000 ELSE 25000 END
        * greatest(0.85, 1 + 0.02 * (model_year - 2018)) END AS DOUBLE) AS purchase_price,
    first_day - 30 AS purchase_date,
    last_day AS last_invoice_date,
    coalesce(last_day < DATE '2022-01-01', false) AS disposed
FROM (
    SELECT CAST(carid AS VARCHAR) AS vehicle_id, {_EARLIEST_ATTRIBUTES},
        CAST(min(invoice_date) AS DATE) AS first_day, CAST(max(invoice_date) AS DATE) AS last_day
    FROM maintenance_invoices WHERE carid IS NOT NULL GROUP BY carid
)
"""

VEHICLE_ASSET = (
    f"SELECT * EXCLUDE (last_invoice_date, disposed) FROM ({VEHICLE_MASTER})"
)

DISPOSAL = f"""
SELECT vehicle_id, last_invoice_date AS disposal_date,
    {divide_half_even(to_decimal("purchase_price") + " * 35", "100")} AS residual_value
FROM ({VEHICLE_MASTER}) WHERE disposed
"""

MONTHLY_MAINTENANCE = f"""
SELECT vehicle_id, month, invoice_cnt, {divide_half_even("spend")} AS maintenance
FROM (
    SELECT CAST(carid AS VARCHAR) AS vehicle_id, strftime(invoice_date, '%Y-%m') AS month,
        count(*) AS invoice_cnt, coalesce(sum({to_decimal(_AMOUNT)}), 0) AS spend
    FROM maintenance_invoices WHERE carid IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
)
"""

CITY_PARKING_TIERS = """
WITH sizes AS (
    SELECT city_id, count(DISTINCT carid) AS vehicle_cnt
    FROM maintenance_invoices WHERE city_id IS NOT NULL GROUP BY city_id
), tiered AS (
    SELECT *, CASE
        WHEN rank() OVER by_size <= greatest(count(*) OVER () // 4, 1) THEN 'large'
        WHEN rank() OVER by_size <= greatest(count(*) OVER () // 2, 1) THEN 'medium'
        ELSE 'small' END AS tier
    FROM sizes WINDOW by_size AS (ORDER BY vehicle_cnt DESC)
)
SELECT *,
    CAST(CASE tier WHEN 'large' THEN 180 WHEN 'medium' THEN 120 ELSE 80 END AS DOUBLE) AS parking
FROM tiered
"""

CITY_ACTIVITY = f"""
SELECT city_id, strftime(invoice_date, '%Y-%m') AS month, count(DISTINCT carid) AS fleet_size,
    count(*) AS invoice_cnt, {mean(_AMOUNT)} AS avg_maintenance
FROM maintenance_invoices WHERE city_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
"""

CITY_FACTOR = f"""
WITH market AS (SELECT {to_decimal(f"median({_PRICE})")} AS daily FROM rental_listings)
SELECT city_id, month, fleet_size, avg_maintenance,
    (SELECT {divide_half_even("daily * 30")} FROM market) AS competitor_avg_rent,
    {divide_half_even("fleet_size * count(*) OVER ()", "sum(fleet_size) OVER ()", 3)} AS demand_index
FROM ({CITY_ACTIVITY})
"""

LISTING_TABLE = f"""
SELECT listing_id, model_key, {finite_or_null("mileage")} AS mileage,
    {finite_or_null("engine_power")} AS engine_power, fuel, paint_color, car_type,
    {_PRICE} AS rental_price_per_day
FROM rental_listings
"""

SEGMENT_RENT_BENCHMARK = f"""
SELECT segment, {divide_half_even("daily")} AS median_daily_rent,
    {divide_half_even("daily * 30")} AS median_monthly_rent, sample_size
FROM (
    SELECT CASE
            WHEN car_type IN ('subcompact', 'hatchback') THEN 'B'
            WHEN car_type IN ('estate', 'suv', 'van') THEN 'D'
            WHEN car_type = 'convertible' THEN 'E'
            ELSE 'C' END AS segment,
        {to_decimal(f"median({_PRICE})")} AS daily, count({_PRICE}) AS sample_size
    FROM rental_listings GROUP BY 1
)
"""

VEHICLE_MONTHLY_TCO = f"""
SELECT *,
    CAST({to_decimal("depreciation + insurance + maintenance + parking")} AS DOUBLE) AS total_cost
FROM (
    SELECT vehicle_id, segment, city_id, brand, model, month,
        {divide_half_even(to_decimal("purchase_price") + " * 65", "100 * 60::BIGINT")} AS depreciation,
        CAST(CASE upper(segment) WHEN 'A' THEN 100 WHEN 'B' THEN 120 WHEN 'C' THEN 150
            WHEN 'D' THEN 180 WHEN 'E' THEN 220 WHEN 'F' THEN 280 ELSE 150
        END AS DOUBLE) AS insurance,
        maintenance, coalesce(parking, 120) AS parking
    FROM ({MONTHLY_MAINTENANCE})
    JOIN ({VEHICLE_ASSET}) USING (vehicle_id)
    LEFT JOIN ({CITY_PARKING_TIERS}) USING (city_id)
)
"""

COST_MONTHLY = f"""
SELECT vehicle_id, month, depreciation, insurance, maintenance, parking FROM ({VEHICLE_MONTHLY_TCO})
"""

TCO_CSV_HANDOFF = f"""
SELECT * REPLACE (
    nullif(segment, '') AS segment, nullif(brand, '') AS brand, nullif(model, '') AS model
)
FROM ({VEHICLE_MONTHLY_TCO})
"""

SEGMENT_RAW_COST = f"""
SELECT segment, count(DISTINCT vehicle_id) AS vehicle_cnt,
    {mean("depreciation")} AS avg_depreciation,
    {mean("maintenance")} AS avg_maintenance,
    {mean("total_cost")} AS avg_total_cost
FROM ({VEHICLE_MONTHLY_TCO}) GROUP BY segment
"""

TOP_COST_CITIES = f"""
SELECT city_id,
    CAST(row_number() OVER (ORDER BY avg_total_cost DESC NULLS LAST, city_id) AS INTEGER)
        AS cost_rank,
    vehicle_cnt, avg_total_cost, avg_maintenance
FROM (
    SELECT city_id, count(DISTINCT vehicle_id) AS vehicle_cnt,
        {mean("total_cost")} AS avg_total_cost, {mean("maintenance")} AS avg_maintenance
    FROM ({VEHICLE_MONTHLY_TCO}) WHERE city_id IS NOT NULL GROUP BY city_id
)
QUALIFY cost_rank <= 20
"""
