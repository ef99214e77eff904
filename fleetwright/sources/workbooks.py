"""Parse folders of XLSX workbooks into typed tables.

A workbook is a non-splittable zip archive, so each is read by one task; the format's limit of
about a million rows per sheet bounds that work. Python code only extracts the raw cell text. Type
conversion, validation and all later steps use native column expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions import conversion
from fleetwright.functions.months import month_label, to_month_index
from fleetwright.plans.parallel import ensure_parallelism
from fleetwright.schemas import Schema
from fleetwright.sources import sheet
from fleetwright.sources.deliveries import (
    MISSING_COLUMNS,
    OK,
    UNREADABLE,
    ParsedFiles,
    read_files,
    record_outcome,
)

# Maps each output column to its header in the source workbook.
INVOICE_HEADERS = {
    "carid": "CARID",
    "brand": "Brand",
    "model": "Model",
    "segment": "Segment",
    "model_year": "Year",
    "fuel_type": "FuelType",
    "city_id": "CityID",
    "invoice_date": "InvoiceDate",
    "grand_total": "GrandTotal",
}
RENTAL_HEADERS = {name: name for name in schemas.RENTALS}

_LINEAGE_SCHEMA = {"file_name": "string", "sheet_row": "int"}
WORKBOOK_INVOICES_SCHEMA = {
    **_LINEAGE_SCHEMA,
    **{name: schemas.INVOICES[name] for name in INVOICE_HEADERS},
    "month": "string",
}
WORKBOOK_RENTALS_SCHEMA = {**_LINEAGE_SCHEMA, **schemas.RENTALS}

_EXTRACTED_SCHEMA = (
    "file_name string, status string, problem string, sheet_row int, "
    "texts array<string>, kinds array<string>"
)
_EXTRACTED_ARROW_TYPE = pa.struct(
    [
        ("file_name", pa.string()),
        ("status", pa.string()),
        ("problem", pa.string()),
        ("sheet_row", pa.int32()),
        ("texts", pa.list_(pa.string())),
        ("kinds", pa.list_(pa.string())),
    ]
)
_BATCH_ROWS = 10_000

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheet)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_invoice_workbooks(spark: SparkSession, delivery: str) -> ParsedFiles:
    """Read a delivery of invoice workbooks, reporting a status for every file."""
    return parse_invoice_workbooks(read_files(spark, delivery)).with_rest_of(delivery)


def read_rental_workbooks(spark: SparkSession, delivery: str) -> ParsedFiles:
    """Read a delivery of rental workbooks, reporting a status for every file."""
    return parse_rental_workbooks(read_files(spark, delivery)).with_rest_of(delivery)


def parse_invoice_workbooks(files: DataFrame) -> ParsedFiles:
    """Parse invoices and add their month. Unparseable values become null; no record is rejected."""
    parsed = _parse_workbooks(files, INVOICE_HEADERS, schemas.INVOICES, required=())
    month = month_label(to_month_index("invoice_date"))
    return ParsedFiles(parsed.withColumn("month", month), WORKBOOK_INVOICES_SCHEMA)


def parse_rental_workbooks(files: DataFrame) -> ParsedFiles:
    """Parse rentals, rejecting records without a valid ``rental_id`` or ``car_id``."""
    parsed = _parse_workbooks(
        files, RENTAL_HEADERS, schemas.RENTALS, required=("rental_id", "car_id")
    )
    return ParsedFiles(parsed, WORKBOOK_RENTALS_SCHEMA)


def _parse_workbooks(
    files: DataFrame,
    headers: Mapping[str, str],
    schema: Schema,
    required: Sequence[str],
) -> DataFrame:
    extracted = ensure_parallelism(
        files.select("file_name", "content"), "file_name"
    ).mapInArrow(
        partial(_extract_batches, headers=list(headers.values())), _EXTRACTED_SCHEMA
    )
    texts, cell_types = F.col("texts"), F.col("kinds")
    records = extracted.withColumns(
        {
            name: _convert_cell(texts[index], cell_types[index], schema[name])
            for index, name in enumerate(headers)
        }
    )
    validation_errors = [
        F.when(F.isnull(name), f"{name} is not a whole number") for name in required
    ]
    reason = F.coalesce(*validation_errors, F.lit(None).cast("string"))
    return records.select(
        *_LINEAGE_SCHEMA,
        *headers,
        F.coalesce("status", record_outcome(reason)).alias("outcome"),
        F.when(F.isnull("status"), reason).otherwise(F.col("problem")).alias("reason"),
        F.col("sheet_row").alias("record_number"),
        F.when(reason.isNotNull(), F.to_json(texts)).alias("record"),
    )


def _convert_cell(text: Column, cell_type: Column, column_type: str) -> Column:
    if column_type == "string":
        return text
    is_number = cell_type == sheet.NUMBER
    if column_type == "timestamp_ntz":
        from_serial = conversion.serial_to_timestamp(text.try_cast("double"))
        return F.when(is_number, from_serial).otherwise(
            conversion.to_timestamp_ntz(text)
        )
    numeric_text = F.when(is_number, text).when(
        cell_type == sheet.TEXT, conversion.plain_decimal_or_null(text)
    )
    if column_type == "bigint":
        return conversion.to_long(numeric_text)
    return conversion.to_number(numeric_text)


def _extract_batches(
    batches: Iterator[pa.RecordBatch], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            rows = _extract_file(file_name.as_py(), content.as_py(), headers)
            for start in range(0, len(rows), _BATCH_ROWS):
                chunk = pa.array(
                    rows[start : start + _BATCH_ROWS], _EXTRACTED_ARROW_TYPE
                )
                yield pa.RecordBatch.from_struct_array(chunk)


def _extract_file(
    file_name: str, content: bytes, headers: Sequence[str]
) -> list[tuple]:
    """Return the file's status row and records. Any corruption in the sheet discards all records."""
    columns: dict[str | None, int] = {}
    records = []
    try:
        for row_number, cells in sheet.iter_first_sheet_rows(content):
            if row_number == 1:
                columns = {
                    text: column for column, (text, _) in reversed(cells.items())
                }
                continue
            texts, cell_types = zip(
                *[
                    cells.get(columns.get(header), sheet.EMPTY_CELL)
                    for header in headers
                ]
            )
            if any(cell_types):
                records.append((file_name, None, None, row_number, texts, cell_types))
    except sheet.CORRUPT_WORKBOOK_ERRORS as error:
        return [
            (
                file_name,
                UNREADABLE,
                f"{type(error).__name__}: {error}",
                None,
                None,
                None,
            )
        ]
    missing = [header for header in headers if header not in columns]
    if missing:
        return [
            (
                file_name,
                MISSING_COLUMNS,
                f"no column {', '.join(missing)}",
                None,
                None,
                None,
            )
        ]
    return [(file_name, OK, None, None, None, None), *records]
