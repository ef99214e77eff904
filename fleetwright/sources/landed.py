"""Readers for raw landing tables, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.schemas import Schema
from fleetwright.sources import filesystem

INVOICES = "maintenance_invoices"
LISTINGS = "rental_listings"
LISTING_UPDATES = "listing_updates"
RENTALS = "rentals"
INVOICE_WORKBOOKS = "invoice_workbooks"
RENTAL_WORKBOOKS = "rental_workbooks"
LISTING_FILES = "listing_files"

# Stored types that can be losslessly widened to each declared type.
_NARROWER_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int"),
    "timestamp_ntz": ("date",),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landing table."""
    return filesystem.join(data_dir, f"{name}.parquet")


def check_columns(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the schema's columns from ``df``; raise if one is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"{source_name} lacks its declared columns: {'; '.join(mismatches)}"
        )
    return df.select(*schema)


def read_checked(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, widen compatible types and validate its schema.

    Passing the schema to the reader instead would silently fill missing columns with nulls.
    """
    filesystem.require_exists(spark, path)
    df = spark.read.parquet(path)
    widened_columns = {
        name: F.col(name).cast(schema[name])
        for name, dtype in df.dtypes
        if dtype in _NARROWER_TYPES.get(schema.get(name), ())
    }
    return check_columns(df.withColumns(widened_columns), schema, path)


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw maintenance invoices."""
    return read_checked(spark, table_path(data_dir, INVOICES), schemas.INVOICES)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rental car listings."""
    return read_checked(spark, table_path(data_dir, LISTINGS), schemas.LISTINGS)


def listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing updates and withdrawals."""
    return read_checked(
        spark, table_path(data_dir, LISTING_UPDATES), schemas.LISTING_UPDATES
    )


def rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rental bookings."""
    return read_checked(spark, table_path(data_dir, RENTALS), schemas.RENTALS)
