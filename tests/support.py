"""Helpers for building test data and comparing results."""

import math
import os
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fleetwright import schemas
from fleetwright.sources import landed

LANDED_SCHEMAS = {
    landed.INVOICES: schemas.INVOICES,
    landed.LISTINGS: schemas.LISTINGS,
    landed.LISTING_UPDATES: schemas.LISTING_UPDATES,
    landed.RENTALS: schemas.RENTALS,
}

# Disable partition coalescing and auto-broadcast joins so small tables get large-table query plans.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in records
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, records):
    """Build a DataFrame using a schema mapping or a DDL string like ``"id bigint, name string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        make_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def make_invoice(carid, invoice_date, amount=100.0, **overrides):
    """Build an invoice record. ``invoice_date`` is an ISO 8601 string or None."""
    return {
        "invoice_id": 1,
        "carid": carid,
        "invoice_date": invoice_date and datetime.fromisoformat(invoice_date),
        "grand_total": amount,
        "received_at": datetime(2023, 6, 1),
        **overrides,
    }


def make_listing(listing_id, price, **overrides):
    """Build a listing record with realistic defaults."""
    defaults = {
        "mileage": 50_000.0,
        "engine_power": 100.0,
        "fuel": "diesel",
        "car_type": "sedan",
    }
    return {"listing_id": listing_id, schemas.PRICE: price, **defaults, **overrides}


def write_landed_tables(folder, **tables):
    """Write landed tables from lists of records; omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in LANDED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            landed.table_path(folder, name),
        )
    return str(folder)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the landed tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in LANDED_SCHEMAS:
            connection.read_parquet(landed.table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_rows(table, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def collect_sorted_rows(table, *columns):
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(collect_rows(table, *columns), key=_sort_key)


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            collect_sorted_rows(actual), collect_sorted_rows(expected)
        )
        if not all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        )
    ]
    assert mismatches[:3] == []
