"""City-level metrics derived from invoices: size tiers and monthly activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions.costs import monthly_parking
from fleetwright.functions.exact import finite_or_null, ratio, rounded_mean
from fleetwright.functions.months import month_label, to_month_index
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import over_global_window, alias_columns
from fleetwright.settings import CostModel


def city_vehicle_counts(invoices: DataFrame) -> DataFrame:
    """Count distinct vehicles per city. A vehicle counts in every city where it has an invoice."""
    with_city = invoices.filter(F.isnotnull("city_id"))
    return with_city.groupBy("city_id").agg(
        F.count_distinct("carid").alias("vehicle_cnt")
    )


def assign_tiers(counts: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Add ``tier`` and ``parking``: the top quartile of cities is large, the second is medium.

    Cities with the same vehicle count share the higher tier.
    """
    # The global window runs over distinct city sizes. These sum to at most the invoice count, so
    # even a trillion invoices yield fewer than 1.5 million rows, regardless of the city count.
    size = F.col("vehicle_cnt")
    size_counts = counts.groupBy(size).agg(F.count("*").alias("cities"))
    ranked = size_counts.select(
        size,
        over_global_window(F.sum("cities"), size.desc()).alias("this_large"),
        over_global_window(F.sum("cities")).alias("all_cities"),
    )

    def compute_threshold(divisor: int) -> Column:
        return F.max(
            F.when(F.col("this_large") >= F.floor(F.col("all_cities") / divisor), size)
        )

    thresholds = ranked.agg(
        compute_threshold(4).alias("large_cut"),
        compute_threshold(2).alias("medium_cut"),
    )
    tier = (
        F.when(size >= F.col("large_cut"), "large")
        .when(size >= F.col("medium_cut"), "medium")
        .otherwise("small")
    )
    tiers = join_lookup(counts, thresholds, on=[]).select(
        "city_id", size, tier.alias("tier")
    )
    return tiers.withColumn("parking", monthly_parking(F.col("tier"), model))


def parking_tiers(invoices: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Return the vehicle count, size tier and tier-based parking cost for each city."""
    return assign_tiers(materialize(city_vehicle_counts(invoices)), model)


def city_month_invoices(invoices: DataFrame) -> DataFrame:
    """Return ``city_id, month_idx, carid, amount`` for invoices with a non-null city and date."""
    return invoices.filter(F.isnotnull("city_id") & F.isnotnull("invoice_date")).select(
        "city_id",
        to_month_index("invoice_date").alias("month_idx"),
        "carid",
        finite_or_null("grand_total").alias("amount"),
    )


def aggregate_by_city_month(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``city_id`` and ``month_idx``, replacing the index with a ``month`` label."""
    aggregated = df.groupBy("city_id", "month_idx").agg(*alias_columns(aggregates))
    return aggregated.select(
        "city_id", month_label(F.col("month_idx")).alias("month"), *aggregates
    )


def city_factor(invoices: DataFrame, market_rent: float | None) -> DataFrame:
    """Return active fleet size, mean invoice, market rent and relative demand per city-month."""
    activity = materialize(
        aggregate_by_city_month(
            city_month_invoices(invoices),
            fleet_size=F.count_distinct("carid"),
            avg_maintenance=rounded_mean("amount"),
        )
    )
    totals = activity.agg(
        F.count("*").alias("groups"), F.sum("fleet_size").alias("all_fleets")
    )
    derived_columns = {
        "competitor_avg_rent": F.lit(market_rent).cast("double"),
        "demand_index": ratio(F.col("fleet_size") * F.col("groups"), "all_fleets", 3),
    }
    return (
        join_lookup(activity, totals, on=[])
        .withColumns(derived_columns)
        .select(*schemas.CITY_FACTOR)
    )
