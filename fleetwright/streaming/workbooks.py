"""Streaming ingestion of invoice workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.sources.deliveries import ParsedFiles
from fleetwright.sources.workbooks import (
    WORKBOOK_INVOICES_SCHEMA,
    parse_invoice_workbooks,
)
from fleetwright.streaming.sinks import LiveTable, Sink


def start_invoice_ingest(files_df: DataFrame, sink: Sink) -> LiveTable:
    """Append the invoices from each new workbook exactly once. Bad files do not fail the stream.

    Invoices and per-file parse statuses are written to one table so that they commit atomically.
    """
    streaming_table = sink.append(parse_invoice_workbooks(files_df).rows)
    return streaming_table.shown_as(
        lambda df: ParsedFiles(df, WORKBOOK_INVOICES_SCHEMA).accepted()
    )


def get_quarantined_files(spark: SparkSession, delivery: str, sink: Sink) -> DataFrame:
    """Return a delivery's workbooks that :func:`start_invoice_ingest` could not load, and why."""
    parsed_files = ParsedFiles(
        spark.read.parquet(sink.table_path), WORKBOOK_INVOICES_SCHEMA
    )
    return parsed_files.with_rest_of(delivery).set_aside()
