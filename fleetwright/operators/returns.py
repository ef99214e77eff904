"""Lifetime profit per vehicle, and profit restatement under revised cost assumptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import remove_float_noise, total
from fleetwright.functions.months import (
    month_index,
    month_label,
    to_month_index,
    parse_month,
)

_FIXED_COST_COLUMNS = ("depreciation", "insurance", "parking")


def lifetime_profit(
    profit: DataFrame, vehicles: DataFrame, disposals: DataFrame, closing_month: str
) -> DataFrame:
    """Compute each vehicle's costs, revenue and payback month over its holding period.

    The holding period runs from purchase to the earlier of disposal and the closing month. Fixed
    costs and revenue also accrue in months without an invoice. The payback month is the first in
    which cumulative revenue, net of all costs except depreciation, reaches the purchase price.
    """
    closing_idx = parse_month(closing_month)
    # A vehicle has at most one row per calendar month, so collecting them into a map is safe.
    entries = F.collect_list(F.struct(month_index("month"), "maintenance_capped"))
    rates = profit.groupBy("vehicle_id").agg(
        *[
            F.max(name).alias(name)
            for name in (*_FIXED_COST_COLUMNS, "est_monthly_revenue")
        ],
        F.map_from_entries(entries).alias("by_month"),
    )
    start = to_month_index("purchase_date")
    end = F.least(to_month_index("disposal_date"), F.lit(closing_idx))
    margin = F.col("est_monthly_revenue") - F.col("insurance") - F.col("parking")

    def accumulate_month(acc: Column, month: Column) -> Column:
        spent = remove_float_noise(
            acc.spent + F.zeroifnull(F.try_element_at("by_month", month))
        )
        is_repaid = remove_float_noise(margin * (month - start + 1) - spent) >= F.col(
            "purchase_price"
        )
        payback = F.coalesce(acc.payback, F.when(is_repaid, month))
        return F.struct(spent.alias("spent"), payback.alias("payback"))

    initial_state = F.struct(
        F.lit(0.0).alias("spent"), F.lit(None).cast("int").alias("payback")
    )
    holding_periods = (
        vehicles.filter(start <= closing_idx)
        .join(rates, "vehicle_id")
        .join(disposals, "vehicle_id", "left")
        .withColumn("held_months", (end - start + 1).cast("long"))
        .withColumn(
            "course",
            F.aggregate(F.sequence(start, end), initial_state, accumulate_month),
        )
    )

    def lifetime_total(rate: Column) -> Column:
        return remove_float_noise(rate * F.col("held_months"))

    maintenance = F.col("course.spent")
    return holding_periods.select(
        "vehicle_id",
        "segment",
        F.isnotnull("disposal_date").alias("disposed"),
        "held_months",
        *[lifetime_total(F.col(name)).alias(name) for name in _FIXED_COST_COLUMNS],
        maintenance.alias("maintenance"),
        lifetime_total(F.col("est_monthly_revenue")).alias("est_revenue"),
        remove_float_noise(
            lifetime_total(margin - F.col("depreciation")) - maintenance
        ).alias("est_profit"),
        month_label(F.col("course.payback")).alias("payback_month"),
    )


def restated_profit(
    revised_profit: DataFrame, vehicles: DataFrame, disposals: DataFrame
) -> DataFrame:
    """Return each vehicle's revised values and profit, and the change from its previous profit.

    ``vehicles`` is the revised vehicle master with each vehicle's previous fixed costs.
    Cost assumptions affect neither maintenance nor revenue, so the change is the difference in
    fixed costs over the vehicle's active months.
    """
    fixed_cost = sum(map(F.col, _FIXED_COST_COLUMNS))
    totals = revised_profit.groupBy("vehicle_id").agg(
        *[F.max(name).alias(name) for name in _FIXED_COST_COLUMNS],
        F.count("*").alias("active_months"),
        F.when(F.count("est_monthly_profit") > 0, total("est_monthly_profit")).alias(
            "est_profit"
        ),
    )
    savings = remove_float_noise(
        (F.col("earlier_fixed") - fixed_cost) * F.col("active_months")
    )
    return (
        totals.join(
            vehicles.withColumn("earlier_fixed", fixed_cost).drop(*_FIXED_COST_COLUMNS),
            "vehicle_id",
        )
        .join(disposals, "vehicle_id", "left")
        .withColumn("profit_change", F.when(F.isnotnull("est_profit"), savings))
        .drop("earlier_fixed")
    )
