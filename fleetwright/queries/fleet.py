"""Vehicle, city and total cost of ownership (TCO) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import economics
from fleetwright.operators import cities, costs, market, vehicles
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.sources import landed


def vehicle_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's earliest non-null attributes and estimated purchase date and price."""
    return vehicles.vehicle_asset(landed.invoices(spark, data_dir))


def disposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle disposals inferred from invoice inactivity, with residual values."""
    return vehicles.disposals(vehicles.vehicle_master(landed.invoices(spark, data_dir)))


def monthly_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice count and total amount by vehicle and calendar month."""
    return costs.monthly_maintenance(landed.invoices(spark, data_dir))


def city_parking_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city as large, medium or small to determine its parking cost."""
    return cities.parking_tiers(landed.invoices(spark, data_dir))


def city_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active fleet size, mean invoice, market rent and demand index per city and month."""
    market_rent = market.market_monthly_rent(landed.listings(spark, data_dir))
    return cities.city_factor(landed.invoices(spark, data_dir), market_rent)


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated listing table: all rows, unfiltered, without the equipment flags."""
    return market.listing_table(landed.listings(spark, data_dir))


def segment_rent_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median daily and monthly market rent per fleet segment."""
    return market.segment_rent_benchmark(landed.listings(spark, data_dir))


def cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maintenance, depreciation, insurance and parking costs per active vehicle-month."""
    invoices_df = landed.invoices(spark, data_dir)
    return costs.cost_monthly(
        costs.monthly_maintenance(invoices_df),
        vehicles.vehicle_asset(invoices_df),
        cities.parking_tiers(invoices_df),
    )


def vehicle_monthly_tco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TCO per vehicle and month, and register it as a temp view of the same name."""
    tco_df = _load_ownership_cost(spark, data_dir)
    tco_df.createOrReplaceTempView(costs.OWNERSHIP_VIEW)
    return tco_df


def tco_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export TCO to CSV and return the data read back from the export."""
    return economics.export_ownership_cost(
        _load_ownership_cost(spark, data_dir), create_scratch_dir(spark)
    )


def segment_raw_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncapped mean monthly cost, grouped by the raw segment value from the invoices."""
    return costs.segment_raw_cost(_load_ownership_cost(spark, data_dir))


def top_cost_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by mean cost per active vehicle-month."""
    return costs.top_cost_cities(_load_ownership_cost(spark, data_dir))


def _load_ownership_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.ownership_cost_from_invoices(landed.invoices(spark, data_dir))
