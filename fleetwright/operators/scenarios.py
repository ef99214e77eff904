"""Sensitivity analysis of segment profit under different cost and utilisation assumptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.costs import monthly_depreciation
from fleetwright.functions.exact import remove_float_noise, exact_sum, split_sum
from fleetwright.operators.profit import (
    ProfitInputs,
    cap_maintenance,
    with_monthly_rent,
)
from fleetwright.settings import CostModel, Market


def _sums_by_setting(amounts: Mapping[int, Column]) -> Column:
    """Build an aggregate that maps each setting value to the ``split_sum`` of its amount."""
    sums = [
        F.struct(
            regular_sum.alias("ordinary"),
            F.zeroifnull(large_value_sum).alias("outsized"),
        )
        for regular_sum, large_value_sum in map(split_sum, amounts.values())
    ]
    return F.map_from_arrays(F.lit(list(amounts)), F.array(*sums))


def scenario_sensitivity(
    invoices: DataFrame,
    listings: DataFrame,
    utilisation_pcts: Sequence[int] = (50, 65, 80),
    useful_life_months: Sequence[int] = (48, 60, 72),
    cap_percentiles: Sequence[int] = (95, 99, 100),
    model: CostModel = CostModel(),
    market: Market = Market(),
) -> DataFrame:
    """Compute mean cost, mean profit and break-even utilisation per segment and scenario.

    Each setting affects one profit term, so all variants of each term are summed in a single pass.
    The resulting row per segment is then exploded into every combination of settings.
    """
    cap_quantiles = [percentile / 100 for percentile in cap_percentiles]
    inputs = ProfitInputs.from_raw(invoices, listings, cap_quantiles, model, market)
    caps = {percentile: inputs.caps[percentile / 100] for percentile in cap_percentiles}
    price = F.col("purchase_price")
    depreciation_columns = {
        f"depreciation_{life}": monthly_depreciation(
            price, replace(model, life_months=life)
        )
        for life in useful_life_months
    }
    rent = F.col("median_monthly_rent")
    vehicles_with_rent = with_monthly_rent(inputs.vehicles, inputs.benchmark)
    priced_vehicles = vehicles_with_rent.filter(price.isNotNull() & rent.isNotNull())

    depreciation_by_life = {
        life: F.col(f"depreciation_{life}") for life in useful_life_months
    }
    maintenance_by_cap = {
        pct: cap_maintenance(F.col("maintenance"), cap) for pct, cap in caps.items()
    }
    segments = (
        inputs.months.join(
            priced_vehicles.withColumns(depreciation_columns), "vehicle_id"
        )
        .groupBy("segment", rent)
        .agg(
            F.count("*").alias("record_cnt"),
            exact_sum(F.col("insurance") + F.col("parking")).alias("other"),
            _sums_by_setting(depreciation_by_life).alias("depreciations"),
            _sums_by_setting(maintenance_by_cap).alias("maintenances"),
        )
    )
    scenarios = (
        segments.withColumn("utilisation_pct", F.explode(F.lit(list(utilisation_pcts))))
        .select("*", F.explode("depreciations").alias("life_months", "depreciation"))
        .select("*", F.explode("maintenances").alias("cap_percentile", "maintenance"))
    )
    regular_cost = (
        F.col("depreciation.ordinary") + F.col("maintenance.ordinary") + F.col("other")
    )
    large_value_cost = F.col("depreciation.outsized") + F.col("maintenance.outsized")
    avg_cost = (regular_cost.cast("double") + large_value_cost) / F.col("record_cnt")
    revenue = remove_float_noise(rent * F.col("utilisation_pct") / 100)
    total_revenue = revenue.cast("decimal(17,4)") * F.col("record_cnt")
    avg_profit = (
        (total_revenue - regular_cost).cast("double") - large_value_cost
    ) / F.col("record_cnt")
    return scenarios.select(
        "utilisation_pct",
        "life_months",
        "cap_percentile",
        "segment",
        "record_cnt",
        avg_cost.alias("avg_total_cost"),
        avg_profit.alias("avg_est_profit"),
        (avg_profit < 0).alias("is_loss"),
        F.try_divide(avg_cost, rent).alias("break_even_utilisation"),
    )
