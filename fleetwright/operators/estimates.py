"""Approximations of metrics that need extra passes or a large shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import total
from fleetwright.operators.cities import city_month_invoices, aggregate_by_city_month
from fleetwright.operators.market import segment_prices
from fleetwright.operators.tiers import apply_bin_edges, compute_bin_edges
from fleetwright.plans.lookup import scalar_aggregate
from fleetwright.plans.sampling import sample_approx
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import summary_rows
from fleetwright.settings import Market, Segmentation


def _sketch_accuracy(rank_error: float) -> int:
    """Return the accuracy for half of ``rank_error``, leaving room to merge per-task sketches."""
    return round(2 / rank_error)


def approx_maintenance_caps(
    vehicle_months: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate caps from a quantile sketch, each with its exact capped months and excess spend."""
    fractions = [percentile / 100 for percentile in percentiles]
    approx_caps = F.percentile_approx(
        "maintenance", fractions, _sketch_accuracy(rank_error)
    )
    with_caps = vehicle_months.select(
        "maintenance", scalar_aggregate(vehicle_months, approx_caps).alias("caps")
    )
    cap_metrics = []
    for index, percentile in enumerate(percentiles):
        cap = F.col("caps")[index]
        excess = F.when(F.col("maintenance") > cap, F.col("maintenance") - cap)
        cap_metrics.append(
            {
                "percentile": F.lit(percentile),
                "vehicle_months": F.count("*"),
                "cap": F.max(cap),
                "capped_months": F.count(excess),
                "excess_maintenance": total(excess),
            }
        )
    return summary_rows(with_caps, cap_metrics).filter(F.col("vehicle_months") > 0)


def approx_rent_benchmark(
    listings: DataFrame, market: Market = Market(), rank_error: float = 0.005
) -> DataFrame:
    """Estimate the median rent per segment in a single pass using a quantile sketch."""
    median = F.percentile_approx("price", 0.5, _sketch_accuracy(rank_error))
    return (
        segment_prices(listings, market)
        .groupBy("segment")
        .agg(
            F.count("price").alias("sample_size"),
            median.alias("median_daily_rent"),
            (median * market.days_per_month).alias("median_monthly_rent"),
        )
    )


def approx_city_demand(invoices: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate active vehicles and relative demand per city-month without shuffling vehicle IDs.

    Each group keeps a HyperLogLog sketch of ``2 ** sketch_bits`` registers. At 13 bits its
    standard error is about 1.2%, and small groups are counted exactly.
    """
    activity = materialize(
        aggregate_by_city_month(
            city_month_invoices(invoices),
            invoice_cnt=F.count("*"),
            fleet_size=F.hll_sketch_estimate(F.hll_sketch_agg("carid", sketch_bits)),
        )
    )
    mean_fleet_size = scalar_aggregate(activity, F.avg("fleet_size"))
    return activity.withColumn(
        "demand_index", F.try_divide(F.col("fleet_size"), mean_fleet_size)
    )


def approx_tiers(
    features: DataFrame,
    settings: Segmentation = Segmentation(),
    rank_error: float = 0.01,
) -> DataFrame:
    """Assign a score and tier to every vehicle using bin edges computed from a sample.

    With ``m`` sampled vehicles, an edge's percentile rank has a standard error of at most
    ``0.5 / sqrt(m)``. The sample is sized so that ``rank_error`` equals six standard errors.
    """
    sample = sample_approx(
        features, "vehicle_id", round((3 / rank_error) ** 2), settings.seed
    )
    return apply_bin_edges(
        features, compute_bin_edges(sample, settings.bins), settings.bins
    )
