"""Approximate queries for fleet and market datasets where exact computation is too slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.operators import costs, estimates
from fleetwright.plans.scratch import materialize
from fleetwright.queries.shared import load_rfm_features
from fleetwright.sources import landed


def approx_maintenance_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate four candidate maintenance caps and the spend in excess of each."""
    maintenance_df = costs.monthly_maintenance(landed.invoices(spark, data_dir))
    return estimates.approx_maintenance_caps(
        materialize(maintenance_df.select("maintenance"))
    )


def approx_rent_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median rent per segment in a single pass."""
    return estimates.approx_rent_benchmark(landed.listings(spark, data_dir))


def approx_city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active vehicle count and demand index per city and month."""
    return estimates.approx_city_demand(landed.invoices(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores and tiers to observed vehicles using approximate ranks (within 1%)."""
    return estimates.approx_tiers(load_rfm_features(spark, data_dir))
