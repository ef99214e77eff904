"""DuckDB SQL for the expected output of streaming jobs that have no batch equivalent."""

from fleetwright.queries.fleet_sql import MONTHLY_MAINTENANCE
from fleetwright.queries.sql_parts import to_decimal, month_index

COST_ALERTS = f"""
SELECT vehicle_id, month, maintenance, CAST(cap AS DOUBLE) AS maintenance_cap,
    CAST({to_decimal("maintenance")} - cap AS DOUBLE) AS excess
FROM (
    SELECT *, {to_decimal("quantile_cont(maintenance, 0.99) OVER ()")} AS cap
    FROM ({MONTHLY_MAINTENANCE})
)
WHERE {to_decimal("maintenance")} > cap
"""

DORMANT_VEHICLES = f"""
SELECT vehicle_id, month AS last_active_month, returned_month,
    coalesce({month_index("returned_month")} - 1, {month_index("current_month")})
        - {month_index("month")} AS silent_months
FROM (
    SELECT *, lead(month) OVER (PARTITION BY vehicle_id ORDER BY month) AS returned_month,
        max(month) OVER () AS current_month
    FROM ({MONTHLY_MAINTENANCE})
)
WHERE silent_months >= 8
"""
