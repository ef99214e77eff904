"""DuckDB SQL for the price queries that do not require a fitted model."""

from fleetwright.queries.sql_parts import (
    to_decimal,
    divide_half_even,
    mean,
    round_half_even,
    stddev,
)
from fleetwright.schemas import FLAGS

_PLAUSIBLE_LISTING_FILTER = """
rental_price_per_day > 0 AND rental_price_per_day < 500
AND mileage >= 0 AND isfinite(mileage) AND engine_power > 0 AND isfinite(engine_power)
"""
_FLAG_COLUMNS = ", ".join(
    f"coalesce(CAST({flag} AS INTEGER), 0) AS {flag}" for flag in FLAGS
)
_MEDIAN_RENT = to_decimal("median(rental_price_per_day)")
_FEATURES = (
    "rental_price_per_day",
    "mileage",
    "log_mileage",
    "engine_power",
    "config_score",
)

CLEAN_LISTINGS = f"""
SELECT *, ln(1 + mileage) AS log_mileage,
    CASE WHEN mileage <= quantile_cont(mileage, 0.25) OVER () THEN 'Q1_low'
        WHEN mileage <= quantile_cont(mileage, 0.5) OVER () THEN 'Q2'
        WHEN mileage <= quantile_cont(mileage, 0.75) OVER () THEN 'Q3'
        ELSE 'Q4_high' END AS mileage_bin,
    {" + ".join(FLAGS)} AS config_score
FROM (
    SELECT listing_id, mileage, engine_power, fuel, car_type, {_FLAG_COLUMNS}, rental_price_per_day
    FROM rental_listings WHERE {_PLAUSIBLE_LISTING_FILTER}
)
"""

PRICE_FACTORS = f"""
SELECT factor, level, count(*) AS count,
    {mean("rental_price_per_day")} AS avg_rent,
    {divide_half_even(_MEDIAN_RENT)} AS median_rent,
    {stddev("rental_price_per_day")} AS std_rent
FROM ({CLEAN_LISTINGS}) UNPIVOT (level FOR factor IN (car_type, fuel, mileage_bin))
GROUP BY factor, level
"""

_AVERAGE_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS {name}_rank"
    for name in _FEATURES
)


def _correlation_row_sql(feature: str) -> str:
    corr_exprs = ", ".join(
        f"nullif({round_half_even(f'corr({feature}_rank, {other}_rank)', 3)}, 'NaN') AS {other}"
        for other in _FEATURES
    )
    return f"SELECT '{feature}' AS feature, {corr_exprs} FROM ranks"


SPEARMAN_MATRIX = f"""
WITH ranks AS (SELECT {_AVERAGE_RANKS} FROM ({CLEAN_LISTINGS}))
{" UNION ALL ".join(map(_correlation_row_sql, _FEATURES))}
"""

CONFIG_PRICE_LIFT = f"""
WITH cleaned AS (
    SELECT *, {to_decimal("median(rental_price_per_day) OVER ()")} AS overall FROM ({CLEAN_LISTINGS})
)
SELECT feature, CASE WHEN flag = 1 THEN 'yes' ELSE 'no' END AS value, count(*) AS count,
    {divide_half_even(_MEDIAN_RENT)} AS median_rent,
    {divide_half_even(_MEDIAN_RENT + " - max(overall)")} AS lift_vs_overall
FROM cleaned UNPIVOT (flag FOR feature IN ({", ".join(FLAGS)}))
GROUP BY 1, 2
"""

PRICE_FACTOR_HIGHLIGHTS = f"""
WITH car_types AS (SELECT level, median_rent FROM ({PRICE_FACTORS}) WHERE factor = 'car_type')
(
    SELECT 'correlate_' || row_number() OVER strongest AS finding, feature AS subject,
        rental_price_per_day AS value
    FROM ({SPEARMAN_MATRIX})
    WHERE feature <> 'rental_price_per_day' AND rental_price_per_day IS NOT NULL
    WINDOW strongest AS (ORDER BY abs(rental_price_per_day) DESC, feature)
    QUALIFY row_number() OVER strongest <= 3
)
UNION ALL (SELECT 'dearest_car_type', * FROM car_types ORDER BY median_rent DESC, level LIMIT 1)
UNION ALL (SELECT 'cheapest_car_type', * FROM car_types ORDER BY median_rent, level LIMIT 1)
UNION ALL (
    SELECT 'top_equipment', feature || '=' || value AS subject, lift_vs_overall
    FROM ({CONFIG_PRICE_LIFT}) ORDER BY lift_vs_overall DESC, subject LIMIT 1
)
"""

GROUP_MEDIAN_PRICE = f"""
SELECT listing_id, car_type, rental_price_per_day,
    CASE WHEN car_type IS NOT NULL
        THEN median(rental_price_per_day) OVER (PARTITION BY car_type) END AS rule_price
FROM rental_listings WHERE {_PLAUSIBLE_LISTING_FILTER}
"""

REGRESSION_METRICS = f"""
WITH cleaned AS (SELECT * FROM rental_listings WHERE {_PLAUSIBLE_LISTING_FILTER}), predicted AS (
    SELECT rental_price_per_day AS actual,
        (SELECT median(rental_price_per_day) FROM cleaned) AS overall_median, typical
    FROM rental_listings
    LEFT JOIN (SELECT car_type, median(rental_price_per_day) AS typical FROM cleaned GROUP BY 1)
        USING (car_type)
    WHERE isfinite(rental_price_per_day)
), errors AS (
    SELECT 'overall_median' AS model, actual, actual - overall_median AS miss FROM predicted
    UNION ALL
    SELECT 'car_type_median', actual, actual - coalesce(typical, overall_median) FROM predicted
)
SELECT model, count(actual) AS listings,
    {round_half_even("100 * avg(abs(miss / nullif(actual, 0)))", 2)} AS mape_pct,
    {round_half_even("sqrt(avg(miss * miss))", 2)} AS rmse,
    {mean("abs(miss)")} AS mae,
    {round_half_even("1 - avg(miss * miss) / nullif(var_pop(actual), 0)", 3)} AS r2
FROM (VALUES ('overall_median'), ('car_type_median')) models(model) LEFT JOIN errors USING (model)
GROUP BY model
"""

_SCALED_INPUTS = ", ".join(
    f"({name} - (SELECT avg({name}) FROM cleaned))"
    f" / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM cleaned) AS z_{name}"
    for name in ("engine_power", "log_mileage", *FLAGS)
)
_LEVELS = ", ".join(
    f"(SELECT list_sort(list(DISTINCT coalesce({name}, 'nan'))) FROM cleaned) AS {name}_levels"
    for name in ("car_type", "fuel")
)
_ONE_HOT_INPUTS = ", ".join(
    f"[CAST(known = coalesce({name}, 'nan') AS INTEGER) FOR known IN {name}_levels]"
    f" AS {name}_onehot"
    for name in ("car_type", "fuel")
)

PRICE_FEATURE_ENCODING = f"""
WITH cleaned AS ({CLEAN_LISTINGS}), updates AS (
    SELECT DISTINCT update_id, engine_power, ln(1 + mileage) AS log_mileage, {_FLAG_COLUMNS},
        car_type, fuel
    FROM listing_updates WHERE NOT withdrawn AND {_PLAUSIBLE_LISTING_FILTER}
)
SELECT update_id, {_SCALED_INPUTS}, {_ONE_HOT_INPUTS} FROM (SELECT *, {_LEVELS} FROM updates)
"""
