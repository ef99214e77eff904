"""Monthly cost of ownership. Months without an invoice have no row and therefore no costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions.costs import (
    monthly_depreciation,
    monthly_insurance,
    monthly_parking,
)
from fleetwright.functions.exact import (
    remove_float_noise,
    finite_or_null,
    rounded_mean,
    split_sum,
)
from fleetwright.functions.months import (
    month_index,
    month_label,
    to_month_index,
    month_start,
    parse_month,
)
from fleetwright.operators.cities import parking_tiers
from fleetwright.operators.vehicles import vehicle_asset
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.ordering import top_ranked
from fleetwright.settings import CostModel

SPEND_TYPE = "decimal(28,6)"
OWNERSHIP_VIEW = "vehicle_monthly_tco"


def monthly_spend(invoices: DataFrame) -> DataFrame:
    """Count and sum invoices per vehicle-month. The total is ``spend`` plus ``outsized_spend``."""
    spend, outsized_spend = split_sum(finite_or_null("grand_total"))
    valid_invoices = invoices.filter(F.isnotnull("carid") & F.isnotnull("invoice_date"))
    vehicle_months = valid_invoices.groupBy(
        "carid", to_month_index("invoice_date").alias("month_idx")
    ).agg(
        F.count("*").alias("invoice_cnt"),
        spend.cast(SPEND_TYPE).alias("spend"),
        F.zeroifnull(outsized_spend).alias("outsized_spend"),
    )
    return vehicle_months.select(
        F.col("carid").cast("string").alias("vehicle_id"),
        month_label(F.col("month_idx")).alias("month"),
        "month_idx",
        "invoice_cnt",
        "spend",
        "outsized_spend",
    )


def spend_as_maintenance() -> Column:
    """Return ``maintenance`` as ``spend`` rounded to cents plus ``outsized_spend``."""
    return (F.bround("spend", 2).cast("double") + F.col("outsized_spend")).alias(
        "maintenance"
    )


def monthly_maintenance(invoices: DataFrame) -> DataFrame:
    """Build the panel for all cost and activity analysis. Includes credit notes and duplicates."""
    spend = monthly_spend(invoices)
    return spend.select("vehicle_id", "month", "invoice_cnt", spend_as_maintenance())


def maintenance_between(invoices: DataFrame, first: str, last: str) -> DataFrame:
    """Build the panel for a month range, with ``month_idx``. The date filter is pushed down."""
    date = F.col("invoice_date")
    start = month_start(parse_month(first))
    end = month_start(parse_month(last) + 1)
    spend = monthly_spend(invoices.filter((date >= start) & (date < end)))
    return spend.select("vehicle_id", "month", "month_idx", spend_as_maintenance())


def filter_month_range(panel: DataFrame, first: str, last: str) -> DataFrame:
    """Filter a panel to an inclusive month range, adding ``month_idx`` if it is missing.

    A stored panel is filtered on ``month`` to enable partition pruning. If ``month_idx`` is
    present it is used instead, so Spark does not format a month label for every invoice.
    """
    if "month_idx" in panel.columns:
        return panel.filter(
            F.col("month_idx").between(parse_month(first), parse_month(last))
        )
    filtered = panel.filter(F.col("month").between(first, last))
    return filtered.withColumn("month_idx", month_index("month"))


def with_fixed_costs(
    vehicles: DataFrame, tiers: DataFrame, model: CostModel = CostModel()
) -> DataFrame:
    """Add each vehicle's fixed monthly costs: depreciation, insurance and home city parking."""
    fixed_costs = {
        "depreciation": monthly_depreciation(F.col("purchase_price"), model),
        "insurance": monthly_insurance(F.col("segment"), model),
        "parking": monthly_parking(F.col("tier"), model),
    }
    vehicles_with_tier = join_lookup(
        vehicles, tiers.select("city_id", "tier"), ["city_id"]
    )
    return vehicles_with_tier.withColumns(fixed_costs).drop("tier")


def cost_monthly(
    maintenance: DataFrame,
    vehicles: DataFrame,
    tiers: DataFrame,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Join actual maintenance with modelled fixed costs for each active vehicle-month."""
    vehicle_costs = with_fixed_costs(vehicles, tiers, model)
    return maintenance.join(vehicle_costs, "vehicle_id").select(*schemas.COST_MONTHLY)


def total_monthly_cost(maintenance: Column) -> Column:
    """Return fixed monthly costs plus ``maintenance``, or null if depreciation is null."""
    return remove_float_noise(
        F.col("depreciation") + F.col("insurance") + maintenance + F.col("parking")
    )


def ownership_cost(vehicle_months: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the total cost per vehicle-month, along with the vehicle's dimension columns.

    The fixed cost columns may come from either input. A vehicle has at most one row per calendar
    month, so this join has no hot key.
    """
    joined = vehicle_months.join(vehicles, "vehicle_id")
    return joined.withColumn(
        "total_cost", total_monthly_cost(F.col("maintenance"))
    ).select(*schemas.OWNERSHIP_COST)


def ownership_cost_from_invoices(
    invoices: DataFrame, model: CostModel = CostModel()
) -> DataFrame:
    """Compute :func:`ownership_cost` from invoices in a single join, without stored tables."""
    tiers = parking_tiers(invoices, model)
    vehicles = with_fixed_costs(vehicle_asset(invoices, model), tiers, model)
    return ownership_cost(monthly_maintenance(invoices), vehicles)


def count_distinct_vehicles() -> Column:
    """Return an aggregate expression that counts distinct vehicles as ``vehicle_cnt``."""
    return F.count_distinct("vehicle_id").alias("vehicle_cnt")


def segment_raw_cost(ownership: DataFrame) -> DataFrame:
    """Return the mean uncapped monthly cost per segment, benchmarked or not, highest first."""
    segments = ownership.groupBy("segment").agg(
        count_distinct_vehicles(),
        rounded_mean("depreciation").alias("avg_depreciation"),
        rounded_mean("maintenance").alias("avg_maintenance"),
        rounded_mean("total_cost").alias("avg_total_cost"),
    )
    return segments.orderBy(F.desc("avg_total_cost"), "segment")


def top_cost_cities(ownership: DataFrame, limit: int = 20) -> DataFrame:
    """Return the home cities with the highest mean uncapped monthly cost."""
    cities = (
        ownership.filter(F.isnotnull("city_id"))
        .groupBy("city_id")
        .agg(
            count_distinct_vehicles(),
            rounded_mean("total_cost").alias("avg_total_cost"),
            rounded_mean("maintenance").alias("avg_maintenance"),
        )
    )
    top_cities = top_ranked(
        cities, "cost_rank", [F.desc("avg_total_cost"), "city_id"], limit
    )
    return top_cities.select("city_id", "cost_rank", *cities.columns[1:])
