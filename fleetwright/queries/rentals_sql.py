"""DuckDB SQL for the rental queries."""

from fleetwright.queries.sql_parts import finite_or_null

RENTAL_ACTIVITY = f"""
SELECT rental_id, car_id, checkin_type, state,
    {finite_or_null("delay_at_checkout_in_minutes")} AS delay_at_checkout_in_minutes,
    previous_ended_rental_id,
    {finite_or_null("time_delta_with_previous_rental_in_minutes")}
        AS time_delta_with_previous_rental_minutes
FROM rentals
"""

_BOOKINGS = f"SELECT DISTINCT * FROM ({RENTAL_ACTIVITY})"

RENTAL_COMPLETION = f"""
SELECT checkin_type, count(*) AS rental_cnt, count(DISTINCT car_id) AS car_cnt,
    count(*) FILTER (state = 'ended') AS ended_cnt,
    count(*) FILTER (state = 'canceled') AS canceled_cnt,
    ended_cnt / rental_cnt AS ended_share,
    count(*) FILTER (delay > 0) / nullif(count(delay), 0) AS late_share,
    median(delay) AS median_delay
FROM (
    SELECT *, CASE WHEN state = 'ended' THEN delay_at_checkout_in_minutes END AS delay
    FROM ({_BOOKINGS})
)
GROUP BY checkin_type
"""

RENTAL_TURNAROUND = f"""
WITH bookings AS ({_BOOKINGS})
SELECT later.rental_id, later.car_id, later.state, later.previous_ended_rental_id,
    later.time_delta_with_previous_rental_minutes AS gap_minutes,
    earlier.delay_at_checkout_in_minutes AS previous_delay_minutes,
    CASE WHEN previous_delay_minutes <= gap_minutes THEN 0
        ELSE previous_delay_minutes - gap_minutes END AS overrun_minutes
FROM bookings later JOIN bookings earlier ON later.previous_ended_rental_id = earlier.rental_id
WHERE later.rental_id <> earlier.rental_id
"""

RENTAL_CHAINS = f"""
WITH RECURSIVE bookings AS ({_BOOKINGS}), traced AS (
    SELECT rental_id, rental_id AS first_rental_id, 0::BIGINT AS depth, 0::DOUBLE AS idle_minutes
    FROM bookings
    WHERE coalesce(previous_ended_rental_id NOT IN (SELECT rental_id FROM bookings), true)
    UNION ALL
    SELECT later.rental_id, first_rental_id, depth + 1,
        idle_minutes + coalesce(later.time_delta_with_previous_rental_minutes, 0)
    FROM traced JOIN bookings later ON later.previous_ended_rental_id = traced.rental_id
)
SELECT rental_id, first_rental_id, depth, idle_minutes
FROM bookings LEFT JOIN traced USING (rental_id)
"""
