"""Vehicle master data, derived from invoices because there is no fleet register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions.costs import purchase_price, residual_value
from fleetwright.schemas import VEHICLE_ATTRIBUTES
from fleetwright.settings import CostModel

# Per-vehicle state: the earliest non-null value of each attribute and its source invoice.
HISTORY_SCHEMA = {
    "vehicle_id": "string",
    **{
        f"first_{name}": f"struct<undated:boolean,at:timestamp_ntz,invoice:bigint,value:{dtype}>"
        for name, dtype in VEHICLE_ATTRIBUTES.items()
    },
    **schemas.columns_of_type("timestamp_ntz", "first_invoiced_at", "last_invoiced_at"),
}


def vehicle_histories(invoices: DataFrame) -> DataFrame:
    """Aggregate invoices into one history row per vehicle, dropping those without a vehicle id.

    Each attribute is the minimum of a struct ordered by date (nulls last), then by invoice id if
    the source has one, then by value. Unlike a window, ``min`` aggregates map-side, reducing the
    pool account (a hot key) to one row per task before the shuffle.
    """
    date = F.col("invoice_date")
    invoice_id = (
        F.col("invoice_id")
        if "invoice_id" in invoices.columns
        else F.lit(0).cast("long")
    )
    sort_keys = [
        date.isNull().alias("undated"),
        date.alias("at"),
        invoice_id.alias("invoice"),
    ]

    def first_non_null(name: str) -> Column:
        observation = F.struct(*sort_keys, F.col(name).alias("value"))
        return F.min(F.when(F.isnotnull(name), observation)).alias(f"first_{name}")

    histories = (
        invoices.filter(F.isnotnull("carid"))
        .groupBy("carid")
        .agg(
            *map(first_non_null, VEHICLE_ATTRIBUTES),
            F.min(date).alias("first_invoiced_at"),
            F.max(date).alias("last_invoiced_at"),
        )
    )
    return histories.withColumn("vehicle_id", F.col("carid").cast("string")).select(
        *HISTORY_SCHEMA
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge histories from multiple batches into one row per vehicle, regardless of batch order."""
    earliest = [
        F.min(name).alias(name) for name in HISTORY_SCHEMA if name.startswith("first_")
    ]
    latest = F.max("last_invoiced_at").alias("last_invoiced_at")
    return histories.groupBy("vehicle_id").agg(*earliest, latest)


def with_master_columns(histories: DataFrame, model: CostModel) -> DataFrame:
    """Add the vehicle master columns, ``last_invoice_date`` and ``disposed`` to the histories."""
    last_date = F.col("last_invoiced_at").cast("date")
    first_date = F.col("first_invoiced_at").cast("date")
    attributes = {name: F.col(f"first_{name}.value") for name in VEHICLE_ATTRIBUTES}
    return histories.withColumns(attributes).withColumns(
        {
            "purchase_price": purchase_price(
                F.col("segment"), F.col("model_year"), model
            ),
            "purchase_date": F.date_sub(first_date, model.purchase_lead_days),
            "last_invoice_date": last_date,
            "disposed": F.coalesce(
                last_date < F.lit(model.disposal_cutoff), F.lit(False)
            ),
        }
    )


def vehicle_master(invoices: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Return each vehicle's earliest attributes, estimated purchase details and disposal status."""
    vehicles = with_master_columns(vehicle_histories(invoices), model)
    return vehicles.select(*schemas.VEHICLE_ASSET, "last_invoice_date", "disposed")


def vehicle_asset(invoices: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Return the vehicle master without the disposal status."""
    return vehicle_master(invoices, model).select(*schemas.VEHICLE_ASSET)


def disposals(master: DataFrame, model: CostModel = CostModel()) -> DataFrame:
    """Return the disposal date and residual value of vehicles last invoiced before the cutoff."""
    return master.filter("disposed").select(
        "vehicle_id",
        F.col("last_invoice_date").alias("disposal_date"),
        residual_value(F.col("purchase_price"), model).alias("residual_value"),
    )
