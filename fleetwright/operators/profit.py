"""Scenario profit: benchmark rent at an assumed utilisation, minus capped cost of ownership.

Rents and costs come from different markets, so these figures are suitable for ranking segments
and cities, but not for accounting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.exact import (
    cents,
    cents_ratio,
    remove_float_noise,
    mean,
    split_ratio,
    split_sum,
    total,
)
from fleetwright.functions.extremes import arg_min
from fleetwright.operators import costs
from fleetwright.operators.cities import parking_tiers
from fleetwright.operators.costs import total_monthly_cost, count_distinct_vehicles
from fleetwright.operators.market import segment_rent_benchmark
from fleetwright.operators.vehicles import vehicle_asset
from fleetwright.plans.lookup import join_lookup, scalar_aggregate
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.quantiles import collect_quantiles
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import alias_columns
from fleetwright.settings import CostModel, Market, Scenario

_AMOUNT_COLUMNS = (
    "depreciation",
    "insurance",
    "parking",
    "maintenance_capped",
    "total_cost_capped",
    "est_monthly_revenue",
    "est_monthly_profit",
)


def maintenance_caps(
    vehicle_months: DataFrame, *cap_quantiles: float
) -> list[float | None]:
    """Return exact maintenance quantiles over all vehicle-months; each is None for empty input."""
    caps = collect_quantiles(vehicle_months, "maintenance", *cap_quantiles)
    return [None if cap is None else round(cap, 6) for cap in caps]


def cap_maintenance(maintenance: Column, cap: float | None) -> Column:
    """Clip maintenance at ``cap``. Nulls are preserved, and there is no lower bound."""
    upper_bound = F.lit(cap).cast("double")
    return F.when(maintenance > upper_bound, upper_bound).otherwise(maintenance)


def with_monthly_rent(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add the ``median_monthly_rent`` of each row's segment, or null if it has no benchmark."""
    return join_lookup(
        df, benchmark.select("segment", "median_monthly_rent"), ["segment"]
    )


def estimate_profit(
    ownership: DataFrame, benchmark: DataFrame, cap: float | None, utilisation: float
) -> DataFrame:
    """Add capped costs, revenue and profit to every vehicle-month, keeping the raw amounts."""
    capped_maintenance = cap_maintenance(F.col("maintenance"), cap)
    estimates = with_monthly_rent(ownership, benchmark).select(
        *ownership.columns,
        capped_maintenance.alias("maintenance_capped"),
        total_monthly_cost(capped_maintenance).alias("total_cost_capped"),
        F.lit(cap).cast("double").alias("maintenance_cap"),
        remove_float_noise(F.col("median_monthly_rent") * utilisation).alias(
            "est_monthly_revenue"
        ),
    )
    profit = remove_float_noise(
        F.col("est_monthly_revenue") - F.col("total_cost_capped")
    )
    return estimates.withColumn("est_monthly_profit", profit)


@dataclass(frozen=True)
class ProfitInputs:
    """Inputs for estimating profit when curated tables are not available."""

    months: DataFrame
    caps: Mapping[float, float | None]
    vehicles: DataFrame
    tiers: DataFrame
    benchmark: DataFrame

    @classmethod
    def from_raw(
        cls,
        invoices: DataFrame,
        listings: DataFrame,
        cap_quantiles: Sequence[float] = (Scenario().cap_quantile,),
        model: CostModel = CostModel(),
        market: Market = Market(),
    ) -> ProfitInputs:
        """Derive the maintenance panel, caps, fixed costs and rent benchmark from raw data."""

        def build_panel_and_caps() -> tuple[DataFrame, dict[float, float | None]]:
            panel = materialize(costs.monthly_maintenance(invoices).drop("invoice_cnt"))
            return panel, dict(
                zip(cap_quantiles, maintenance_caps(panel, *cap_quantiles))
            )

        (vehicle_months, caps), tiers, benchmark = run_concurrently(
            invoices.sparkSession,
            build_panel_and_caps,
            lambda: parking_tiers(invoices, model),
            lambda: materialize(segment_rent_benchmark(listings, market)),
        )
        vehicles = costs.with_fixed_costs(vehicle_asset(invoices, model), tiers, model)
        return cls(vehicle_months, caps, vehicles, tiers, benchmark)

    def monthly_profit(self, scenario: Scenario = Scenario()) -> DataFrame:
        """Run :func:`estimate_profit` for a scenario. Its cap quantile must be in ``caps``."""
        ownership = costs.ownership_cost(self.months, self.vehicles)
        cap = self.caps[scenario.cap_quantile]
        return estimate_profit(ownership, self.benchmark, cap, scenario.utilisation)


def profit_totals(profit: DataFrame) -> DataFrame:
    """Count vehicles and months, and sum and count each amount, per segment and home city.

    A vehicle has one segment and one home city, so all measures are additive, including the
    distinct vehicle count. The three summaries below can therefore share one pass over the data.
    """
    sums = {}
    for name in _AMOUNT_COLUMNS:
        sums[f"{name}_sum"], sums[f"{name}_outsized"] = split_sum(name)
    counts = {f"{name}_count": F.count(name) for name in _AMOUNT_COLUMNS}
    return profit.groupBy("segment", "city_id").agg(
        count_distinct_vehicles(),
        F.count("*").alias("record_cnt"),
        *alias_columns(sums),
        *alias_columns(counts),
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _means_from_totals(**amount_columns: str) -> list[Column]:
    suffixes = ("sum", "outsized", "count")
    return [
        split_ratio(
            *[F.sum(f"{column}_{suffix}") for suffix in suffixes], places=2
        ).alias(name)
        for name, column in amount_columns.items()
    ]


def _filter_benchmarked(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("est_monthly_revenue_count") > 0)


def segment_profitability(totals: DataFrame) -> DataFrame:
    """Average cost, revenue and profit per active month by benchmarked segment, lowest profit first."""
    means = _means_from_totals(
        avg_depreciation="depreciation",
        avg_maintenance="maintenance_capped",
        avg_total_cost="total_cost_capped",
        avg_est_revenue="est_monthly_revenue",
        avg_est_profit="est_monthly_profit",
    )
    counts = [_sum_column("vehicle_cnt"), _sum_column("record_cnt")]
    segments = _filter_benchmarked(totals).groupBy("segment").agg(*counts, *means)
    # Compute the margin from the rounded means so it can be verified against the reported values.
    profit_cents = cents("avg_est_profit")
    revenue_cents = cents("avg_est_revenue")
    derived_columns = {
        "profit_margin": cents_ratio(profit_cents, revenue_cents, 3),
        "is_loss": F.coalesce(profit_cents < 0, F.lit(False)),
    }
    return segments.withColumns(derived_columns).orderBy(
        F.asc_nulls_last("avg_est_profit"), "segment"
    )


def city_profitability(totals: DataFrame) -> DataFrame:
    """Return the mean capped cost and profit per home city, lowest profit first.

    Cost is averaged over all vehicle-months, but profit only over those in benchmarked segments.
    """
    means = _means_from_totals(
        avg_maintenance="maintenance_capped",
        avg_total_cost="total_cost_capped",
        avg_est_profit="est_monthly_profit",
    )
    with_city = totals.filter(F.isnotnull("city_id"))
    cities = with_city.groupBy("city_id").agg(_sum_column("vehicle_cnt"), *means)
    return cities.orderBy(F.asc_nulls_last("avg_est_profit"), "city_id")


def segment_cost_breakdown(totals: DataFrame) -> DataFrame:
    """Break down mean monthly cost per benchmarked segment; "other" is insurance plus parking."""
    means = _means_from_totals(
        avg_depreciation="depreciation",
        avg_maintenance="maintenance_capped",
        avg_insurance="insurance",
        avg_parking="parking",
    )
    other_costs = remove_float_noise(F.col("avg_insurance") + F.col("avg_parking"))
    segments = _filter_benchmarked(totals).groupBy("segment").agg(*means)
    return segments.withColumn("avg_other", other_costs).orderBy("segment")


def segment_city_profitability(profit: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return cost, profit and share of the city's fleet for each city and segment."""
    valid_months = profit.filter(
        F.isnotnull("city_id") & F.isnotnull("est_monthly_profit")
    )
    measures = {
        "avg_total_cost": mean("total_cost_capped"),
        "avg_est_profit": mean("est_monthly_profit"),
        "profit_margin": F.try_divide(
            total("est_monthly_profit"), total("est_monthly_revenue")
        ),
    }
    city_segments = valid_months.groupBy("city_id", "segment").agg(
        count_distinct_vehicles(),
        F.count("*").alias("record_cnt"),
        *alias_columns(measures),
    )
    # Window partitions stay small: a city has at most one row per benchmarked segment.
    city_fleet_size = F.sum("vehicle_cnt").over(Window.partitionBy("city_id"))
    return join_lookup(
        city_segments, tiers.select("city_id", "tier"), ["city_id"]
    ).select(
        "city_id",
        "segment",
        "tier",
        "vehicle_cnt",
        "record_cnt",
        (F.col("vehicle_cnt") / city_fleet_size).alias("fleet_share"),
        *measures,
    )


def vehicle_cost_audit(profit: DataFrame) -> DataFrame:
    """Return maintenance statistics for each vehicle in the least profitable segment.

    A high maximum with a low median indicates a one-off repair; a high median, recurring costs.
    """
    segments = segment_profitability(profit_totals(profit))
    least_profitable_segment = scalar_aggregate(
        segments, arg_min("avg_est_profit", "segment")["segment"]
    )
    maintenance = F.col("maintenance")
    # A vehicle has at most one row per calendar month, so the built-in median is safe here.
    return (
        profit.filter(F.col("segment") == least_profitable_segment)
        .groupBy("vehicle_id", "segment")
        .agg(
            F.count("*").alias("active_months"),
            F.count_if(maintenance > F.col("maintenance_cap")).alias("capped_months"),
            F.count_if(F.col("est_monthly_profit") < 0).alias("loss_months"),
            total(maintenance).alias("total_maintenance"),
            F.max(maintenance).alias("max_maintenance"),
            remove_float_noise(F.median(maintenance)).alias("median_maintenance"),
            total(maintenance - F.col("maintenance_capped")).alias(
                "excess_maintenance"
            ),
        )
    )
