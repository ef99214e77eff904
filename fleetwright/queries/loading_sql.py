"""The load and merge queries over the landed tables, in DuckDB SQL."""

from fleetwright import schemas
from fleetwright.queries import fleet_sql
from fleetwright.queries.profit_sql import VEHICLE_MONTHLY_PROFIT
from fleetwright.queries.rentals_sql import RENTAL_ACTIVITY
from fleetwright.queries.sql_parts import finite_or_null, total

_CURATED_CTES = f"""
vehicle_asset AS ({fleet_sql.VEHICLE_ASSET}),
cost_monthly AS ({fleet_sql.COST_MONTHLY}),
city_factor AS ({fleet_sql.CITY_FACTOR}),
disposal AS ({fleet_sql.DISPOSAL}),
segment_rent_benchmark AS ({fleet_sql.SEGMENT_RENT_BENCHMARK}),
rental_activity AS ({RENTAL_ACTIVITY}),
listing_table AS ({fleet_sql.LISTING_TABLE})
"""

# Table name -> (control total column, unique key, non-nullable columns).
_AUDITED_TABLES = {
    "vehicle_asset": ("purchase_price", "vehicle_id", schemas.VEHICLE_ASSET),
    "cost_monthly": ("maintenance", "vehicle_id,month", schemas.COST_MONTHLY),
    "city_factor": ("fleet_size", "city_id,month", schemas.CITY_FACTOR),
    "disposal": ("residual_value", "vehicle_id", schemas.DISPOSAL),
    "segment_rent_benchmark": ("sample_size", "segment", schemas.RENT_BENCHMARK),
    "rental_activity": (
        "delay_at_checkout_in_minutes",
        "rental_id",
        ("rental_id", "car_id", "state"),
    ),
    "listing_table": (
        schemas.PRICE,
        "listing_id",
        ("listing_id", "model_key", schemas.PRICE),
    ),
}

LOAD_REPORT = f"WITH {_CURATED_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        coalesce({total(control_column)}, 0) AS control_total
    FROM {table}
    """ for table, (control_column, _, _) in _AUDITED_TABLES.items())

_NOT_NULL_CHECKS = [
    f"""
    SELECT '{table}' AS table_name, 'not_null' AS rule, '{column}' AS column_name,
        count(*) - count({column}) AS violations
    FROM {table}
    """
    for table, (_, _, required_columns) in _AUDITED_TABLES.items()
    for column in required_columns
]
_UNIQUE_CHECKS = [
    f"SELECT '{table}', 'unique', '{key}', count(*) - count(DISTINCT row({key})) FROM {table}"
    for table, (_, key, _) in _AUDITED_TABLES.items()
]
_FOREIGN_KEY_CHECKS = [f"""
    SELECT '{table}', 'foreign_key', 'vehicle_id', count(*)
    FROM {table} ANTI JOIN vehicle_asset USING (vehicle_id)
    """ for table in ("cost_monthly", "disposal")]

CONSTRAINT_AUDIT = f"WITH {_CURATED_CTES}" + " UNION ALL ".join(
    _NOT_NULL_CHECKS + _UNIQUE_CHECKS + _FOREIGN_KEY_CHECKS
)

MERGED_LISTINGS = f"""
WITH deciding AS (
    SELECT * FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC, update_id DESC) = 1
), merged AS (
    SELECT {", ".join(schemas.LISTINGS)}, updated_at FROM deciding WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT * FROM rental_listings ANTI JOIN deciding USING (listing_id)
)
SELECT * REPLACE (
    {finite_or_null("mileage")} AS mileage,
    {finite_or_null("engine_power")} AS engine_power,
    {finite_or_null("rental_price_per_day")} AS rental_price_per_day
)
FROM merged
"""

INVOICE_RECONCILIATION = f"""
WITH entries AS (
    SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS month,
        coalesce({finite_or_null("grand_total")}, 0) AS amount,
        carid IS NOT NULL AND invoice_date IS NOT NULL AS booked,
        booked AND 1 < row_number() OVER (
            PARTITION BY invoice_id, booked ORDER BY received_at, invoice_date, amount) AS resent
    FROM maintenance_invoices
), costs AS (
    SELECT month, {total("maintenance")} AS spend,
        {total("maintenance - maintenance_capped")} AS capped_off
    FROM ({VEHICLE_MONTHLY_PROFIT}) GROUP BY month
)
SELECT month, count(*) AS delivered_rows, {total("amount")} AS delivered_amount,
    count(*) FILTER (NOT booked) AS excluded_rows,
    {total("if(booked, 0, amount)")} AS excluded_amount,
    count(*) FILTER (booked) AS booked_rows, coalesce(max(spend), 0) AS booked_amount,
    count(*) FILTER (resent) AS resent_rows, {total("if(resent, amount, 0)")} AS resent_amount,
    coalesce(max(capped_off), 0) AS capped_off_amount
FROM entries LEFT JOIN costs USING (month) GROUP BY month
"""
