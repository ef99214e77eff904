"""Tables updated incrementally from an invoice stream, using the same operators as the batch jobs.

Invoices can be more than a year late and none may be dropped, so there is no watermark. The state
is one small row per key, which a sink keeps in RocksDB rather than on the heap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import remove_float_noise, rounded_mean
from fleetwright.functions.months import month_label, to_month_index
from fleetwright.operators import cities, costs, vehicles
from fleetwright.plans.lookup import scalar_aggregate
from fleetwright.settings import CostModel
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.streaming.arrivals import deduplicate_stream
from fleetwright.streaming.sinks import LiveTable, Sink

_VEHICLE_MONTH_KEY = ("vehicle_id", "month")


def monthly_maintenance(invoices: DataFrame, sink: Sink) -> LiveTable:
    """Upsert maintenance cost per vehicle-month. Late invoices update their month, however old."""
    return sink.upsert(costs.monthly_maintenance(invoices), _VEHICLE_MONTH_KEY)


def vehicle_master(
    invoices: DataFrame, sink: Sink, model: CostModel = CostModel()
) -> LiveTable:
    """Upsert the vehicle master and disposal status.

    Attributes are resolved by invoice date, not by arrival order.
    """
    return sink.upsert(vehicles.vehicle_master(invoices, model), ("vehicle_id",))


def city_activity(invoices: DataFrame, sink: Sink) -> LiveTable:
    """Upsert the exact active fleet size, invoice count and mean amount per city and month."""
    city_invoices = cities.city_month_invoices(invoices)
    # Streaming does not support distinct counts, so emit one extra event per vehicle and city-month.
    visits = city_invoices.select("city_id", "month_idx", "carid").dropna()
    events = city_invoices.withColumn("carid", F.lit(None)).unionByName(
        deduplicate_stream(visits, visits.columns), allowMissingColumns=True
    )
    activity = cities.aggregate_by_city_month(
        events,
        fleet_size=F.count("carid"),
        invoice_cnt=F.count_if(F.isnull("carid")),
        avg_maintenance=rounded_mean("amount"),
    )
    return sink.upsert(activity, ("city_id", "month"))


def start_cost_alerts(invoices: DataFrame, sink: Sink, cap: float | None) -> LiveTable:
    """Alert on each vehicle-month above the cap, deleting the alert if credits offset the excess."""
    limit = F.lit(math.inf if cap is None else float(cap))
    over_cap = F.col("maintenance") > limit
    monthly_costs = costs.monthly_maintenance(invoices).select(
        *_VEHICLE_MONTH_KEY,
        "maintenance",
        limit.alias("maintenance_cap"),
        remove_float_noise(F.col("maintenance") - limit).alias("excess"),
    )

    def upsert_alerts(alerts: KeyedTable, batch_id: int, batch_df: DataFrame) -> None:
        open_alerts = alerts.read(batch_id - 1).select(
            *_VEHICLE_MONTH_KEY, F.lit(True).alias("was_open")
        )
        candidates = batch_df.join(open_alerts, list(_VEHICLE_MONTH_KEY), "left")
        alerts.upsert(
            batch_id, candidates.filter(over_cap | F.col("was_open")), delete=~over_cap
        )

    return sink.upsert(monthly_costs, _VEHICLE_MONTH_KEY, upsert_alerts)


def dormant_vehicles(
    invoices: DataFrame, sink: Sink, silent_months: int = 8
) -> LiveTable:
    """Track each vehicle's activity gaps of at least ``silent_months``, and the month it returned.

    A vehicle's stored row lists its gaps and is replaced whenever it gets an invoice. The last
    gap is open-ended. Its length is computed at read time against the latest month across all
    vehicles, so a new month does not rewrite every vehicle's row.
    """
    active_months = (
        invoices.dropna(subset=["carid", "invoice_date"])
        .groupBy("carid")
        .agg(
            F.sort_array(F.collect_set(to_month_index("invoice_date"))).alias("months")
        )
    )

    def build_gap(month: Column, index: Column) -> Column:
        return F.struct(
            month.alias("last_active"), F.get("months", index + 1).alias("returned")
        )

    def is_open_or_long_gap(gap: Column) -> Column:
        return gap.returned.isNull() | (gap.returned - gap.last_active > silent_months)

    def compute_dormant_periods(stored_df: DataFrame) -> DataFrame:
        gaps = stored_df.select("vehicle_id", F.inline("silences"))
        last_inactive = F.coalesce(
            F.col("returned") - 1, scalar_aggregate(gaps, F.max("last_active"))
        )
        return gaps.select(
            "vehicle_id",
            month_label(F.col("last_active")).alias("last_active_month"),
            month_label(F.col("returned")).alias("returned_month"),
            (last_inactive - F.col("last_active")).alias("silent_months"),
        ).filter(F.col("silent_months") >= silent_months)

    gaps_by_vehicle = active_months.select(
        F.col("carid").cast("string").alias("vehicle_id"),
        F.filter(F.transform("months", build_gap), is_open_or_long_gap).alias(
            "silences"
        ),
    )
    return sink.upsert(gaps_by_vehicle, ("vehicle_id",)).shown_as(
        compute_dormant_periods
    )
