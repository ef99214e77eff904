"""Schemas of the landed and curated tables, as ordered ``name: SQL type`` mappings."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the given data type."""
    return dict.fromkeys(names, data_type)


# Boolean equipment columns of a listing.
FLAGS = (
    "private_parking_available",
    "has_gps",
    "has_air_conditioning",
    "automatic_car",
    "has_connect",
    "has_speed_regulator",
    "winter_tires",
)
PRICE = "rental_price_per_day"

# Extra column on listings read from CSV, recording which flag columns the source file contained.
FLAGS_DELIVERED = "flags_delivered"

VEHICLE_ATTRIBUTES = {
    **columns_of_type("string", "brand", "model", "segment", "fuel_type"),
    **columns_of_type("bigint", "model_year", "city_id"),
}

INVOICES = {
    **columns_of_type("bigint", "invoice_id", "carid"),
    **VEHICLE_ATTRIBUTES,
    "invoice_date": "timestamp_ntz",
    "grand_total": "double",
    "received_at": "timestamp_ntz",
}

LISTINGS = {
    "listing_id": "bigint",
    "model_key": "string",
    **columns_of_type("double", "mileage", "engine_power"),
    **columns_of_type("string", "fuel", "paint_color", "car_type"),
    **columns_of_type("boolean", *FLAGS),
    PRICE: "double",
}

LISTING_UPDATES = {
    **columns_of_type("bigint", "update_id", "listing_id"),
    "updated_at": "timestamp_ntz",
    "withdrawn": "boolean",
    **LISTINGS,
}

_BOOKING = {
    **columns_of_type("bigint", "rental_id", "car_id"),
    **columns_of_type("string", "checkin_type", "state"),
    "delay_at_checkout_in_minutes": "double",
    "previous_ended_rental_id": "bigint",
}
RENTALS = {**_BOOKING, "time_delta_with_previous_rental_in_minutes": "double"}

VEHICLE_ASSET = {
    "vehicle_id": "string",
    **VEHICLE_ATTRIBUTES,
    "purchase_price": "double",
    "purchase_date": "date",
}

COST_COMPONENTS = columns_of_type(
    "double", "depreciation", "insurance", "maintenance", "parking"
)
COST_MONTHLY = {**columns_of_type("string", "vehicle_id", "month"), **COST_COMPONENTS}

CITY_FACTOR = {
    "city_id": "bigint",
    "month": "string",
    "fleet_size": "bigint",
    **columns_of_type(
        "double", "avg_maintenance", "competitor_avg_rent", "demand_index"
    ),
}

DISPOSAL = {"vehicle_id": "string", "disposal_date": "date", "residual_value": "double"}

RENT_BENCHMARK = {
    "segment": "string",
    **columns_of_type("double", "median_daily_rent", "median_monthly_rent"),
    "sample_size": "bigint",
}

RENTAL_ACTIVITY = {**_BOOKING, "time_delta_with_previous_rental_minutes": "double"}

LISTING_TABLE = {
    name: data_type for name, data_type in LISTINGS.items() if name not in FLAGS
}

OWNERSHIP_COST = {
    **columns_of_type("string", "vehicle_id", "segment"),
    "city_id": "bigint",
    **columns_of_type("string", "brand", "model", "month"),
    **COST_COMPONENTS,
    "total_cost": "double",
}
