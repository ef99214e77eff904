"""Queries for file ingestion, curated table loads and merges, and the end-to-end analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.months import month_start, parse_month
from fleetwright.jobs import accounts, curated, ingest
from fleetwright.jobs.analysis import Analysis
from fleetwright.jobs.cost_merge import CostTables
from fleetwright.jobs.listing_merge import CurrentListings
from fleetwright.operators import listings, market
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.plans.summaries import union_all
from fleetwright.schemas import PRICE
from fleetwright.sources import filesystem, landed

# Invoices are merged in three batches, split on received_at at the start of these months.
_DELIVERY_CUTOFFS = ("2022-07", "2023-01")


def ingest_invoice_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoice workbooks into one typed table, adding the invoice month."""
    return _ingest(spark, data_dir, ingest.INVOICE_WORKBOOKS)


def ingest_rental_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rental workbooks into one typed table."""
    return _ingest(spark, data_dir, ingest.RENTAL_WORKBOOKS)


def ingest_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listing CSV files into one typed table."""
    return _ingest(spark, data_dir, ingest.LISTING_FILES)


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read status and record count of each source file."""
    return ingest.audit_deliveries(spark, _get_deliveries(data_dir))


def load_fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated tables from source files and return row counts and control totals."""
    return ingest.load_fleet_files(
        spark, _get_deliveries(data_dir), create_scratch_dir(spark)
    )


def refresh_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated tables from landed tables and return row counts and control totals."""
    return curated.refresh_curated_tables(spark, data_dir, create_scratch_dir(spark))


def provenance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated tables and return each table's lineage, notes and row count."""
    folder = create_scratch_dir(spark)
    report_df = curated.refresh_curated_tables(spark, data_dir, folder)
    lineage_df = curated.LINEAGE.read(spark, folder).join(report_df, "table_name")
    return lineage_df.select(
        "table_name", "source_name", "source_location", "notes", "row_count"
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated tables and count not-null, unique and foreign key violations."""
    folder = create_scratch_dir(spark)
    curated.refresh_curated_tables(spark, data_dir, folder)
    return curated.audit_constraints(spark, folder)


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received, excluded, booked and duplicate invoices and over-cap spend by month."""
    folder = create_scratch_dir(spark)
    invoices_df = landed.invoices(spark, data_dir)
    curated.store_fleet_tables(invoices_df, folder, with_disposal=False)
    return accounts.reconcile_invoices(invoices_df, folder)


def listings_fallback_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price jobs' cleaned listings from both the CSV source and the curated fallback."""
    folder = create_scratch_dir(spark)
    csv_df = ingest.read_listings(spark, _get_deliveries(data_dir).listings, folder)
    curated.LISTING_TABLE.write(market.listing_table(csv_df), folder)
    fallback_df = ingest.read_listings(
        spark, filesystem.join(folder, "no_delivery"), folder
    )
    columns = [
        "source",
        "listing_id",
        "mileage",
        "engine_power",
        "fuel",
        "car_type",
        PRICE,
    ]
    cleaned_dfs = map(listings.plausible_listings, (csv_df, fallback_df))
    return union_all(df.select(*columns, "config_score") for df in cleaned_dfs)


def incremental_cost_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge invoice batches in arrival order and return the monthly cost table."""
    invoices_df = landed.invoices(spark, data_dir)
    received_at = F.col("received_at")
    first_cutoff, second_cutoff = (
        month_start(parse_month(month)) for month in _DELIVERY_CUTOFFS
    )
    tables = CostTables(spark, create_scratch_dir(spark))
    tables.merge("first", invoices_df.filter(received_at < first_cutoff))
    tables.merge(
        "second",
        invoices_df.filter(
            (received_at >= first_cutoff) & (received_at < second_cutoff)
        ),
    )
    tables.merge("third", invoices_df.filter(received_at >= second_cutoff))
    return tables.cost_monthly()


def merge_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all listing upserts and deletes and return the active listings."""
    current_listings = CurrentListings(spark, create_scratch_dir(spark))
    current_listings.load(landed.listings(spark, data_dir))
    current_listings.merge(landed.listing_updates(spark, data_dir))
    return current_listings.read()


def fleet_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine jobs, from landed tables to both reports, and return each output's row count."""
    return Analysis(spark, data_dir, create_scratch_dir(spark)).run()


def _ingest(spark: SparkSession, data_dir: str, source: ingest.FileSource) -> DataFrame:
    return source.ingest(
        spark, landed.table_path(data_dir, source.name), create_scratch_dir(spark)
    )


def _get_deliveries(data_dir: str) -> ingest.Deliveries:
    return ingest.Deliveries(
        invoices=landed.table_path(data_dir, landed.INVOICE_WORKBOOKS),
        listings=landed.table_path(data_dir, landed.LISTING_FILES),
        rentals=landed.table_path(data_dir, landed.RENTAL_WORKBOOKS),
    )
