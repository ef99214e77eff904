"""Ingest delivered workbooks and CSV files into typed tables, quarantining invalid input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.jobs import curated
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.summaries import union_all
from fleetwright.schemas import FLAGS, FLAGS_DELIVERED
from fleetwright.settings import CostModel, Market
from fleetwright.sources import filesystem, landed, listing_csv, workbooks
from fleetwright.sources.datasets import ParquetTable
from fleetwright.sources.deliveries import OK, QUARANTINE_SCHEMA, ParsedFiles


@dataclass(frozen=True)
class FileSource:
    """A source file type, with its reader and target table."""

    name: str
    read: Callable[[SparkSession, str], ParsedFiles]
    table: ParquetTable

    @property
    def set_aside(self) -> ParquetTable:
        """The quarantine table for invalid files and rejected records, with rejection reasons."""
        return ParquetTable(f"{self.table.name}_set_aside", QUARANTINE_SCHEMA)

    def ingest(self, spark: SparkSession, delivery_path: str, folder: str) -> DataFrame:
        """Parse the files once, write the target and quarantine tables, and return the target."""
        parsed = self.read(spark, delivery_path).materialized()
        run_concurrently(
            spark,
            partial(self.table.write, parsed.accepted(), folder),
            partial(self.set_aside.write, parsed.set_aside(), folder),
        )
        return self.table.read(spark, folder)

    def audit(self, spark: SparkSession, delivery_path: str) -> DataFrame:
        """Return each file's status and record counts without writing any tables."""
        file_stats = self.read(spark, delivery_path).audit()
        return file_stats.select(F.lit(self.name).alias("source"), "*")


INVOICE_WORKBOOKS = FileSource(
    landed.INVOICE_WORKBOOKS,
    workbooks.read_invoice_workbooks,
    ParquetTable("ingested_invoices", workbooks.WORKBOOK_INVOICES_SCHEMA),
)
RENTAL_WORKBOOKS = FileSource(
    landed.RENTAL_WORKBOOKS,
    workbooks.read_rental_workbooks,
    ParquetTable("ingested_rentals", workbooks.WORKBOOK_RENTALS_SCHEMA),
)
LISTING_FILES = FileSource(
    landed.LISTING_FILES,
    listing_csv.read_listing_files,
    ParquetTable("ingested_listings", listing_csv.CSV_LISTINGS_SCHEMA),
)


@dataclass(frozen=True)
class Deliveries:
    """Paths to the three source folders or packed tables for one load."""

    invoices: str
    listings: str
    rentals: str

    def by_source(self) -> list[tuple[FileSource, str]]:
        """Return a (source, path) pair for each delivery."""
        return [
            (INVOICE_WORKBOOKS, self.invoices),
            (LISTING_FILES, self.listings),
            (RENTAL_WORKBOOKS, self.rentals),
        ]


def audit_deliveries(spark: SparkSession, deliveries: Deliveries) -> DataFrame:
    """Return one row per file with its parse status and accepted and rejected record counts."""
    return union_all(
        source.audit(spark, path) for source, path in deliveries.by_source()
    )


def load_fleet_files(
    spark: SparkSession,
    deliveries: Deliveries,
    folder: str,
    model: CostModel = CostModel(),
    rents: Market = Market(),
) -> DataFrame:
    """Ingest all three deliveries and rebuild the curated tables from them.

    Nothing is written unless all three paths exist.
    """
    for _, path in deliveries.by_source():
        filesystem.require_exists(spark, path)
    ingest_tasks = [
        partial(source.ingest, spark, path, folder)
        for source, path in deliveries.by_source()
    ]
    invoices, listings, rentals = run_concurrently(spark, *ingest_tasks)
    raw = curated.RawInputs(invoices, listings, rentals, locations=vars(deliveries))
    return curated.store_tables(raw, folder, model, rents)


def read_listings(spark: SparkSession, delivery_path: str, folder: str) -> DataFrame:
    """Read listings for the price jobs, recording their origin in a ``source`` column.

    Prefers the CSV delivery because it is the only source with equipment flags. Falls back to the
    curated listing table only if the delivery path is missing, not if it is empty or malformed.
    Flag columns missing from every file are dropped rather than returned as null.
    """
    if filesystem.exists(spark, delivery_path):
        parsed = listing_csv.read_listing_files(spark, delivery_path).materialized()
        present_flags = parsed.rows.filter(F.col("outcome") == OK).select(
            F.explode(FLAGS_DELIVERED)
        )
        missing_flags = set(FLAGS).difference(
            present_flags.distinct().toArrow()[0].to_pylist()
        )
        listings = parsed.accepted(FLAGS_DELIVERED).drop("file_name", *missing_flags)
        return listings.withColumn("source", F.lit("csv"))
    return curated.LISTING_TABLE.read(spark, folder).withColumn(
        "source", F.lit("table")
    )
