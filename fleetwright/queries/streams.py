"""Streaming job backfills. Each replays a landed table and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright import schemas
from fleetwright.jobs.economics import PRICE_MODEL_FILE
from fleetwright.models.pricing import fit_price_model
from fleetwright.operators.costs import monthly_maintenance
from fleetwright.operators.listings import plausible_listings
from fleetwright.operators.profit import maintenance_caps
from fleetwright.plans.parallel import estimate_partition_count
from fleetwright.plans.scratch import materialize, create_scratch_dir
from fleetwright.settings import Scenario
from fleetwright.sources import filesystem, landed
from fleetwright.sources.deliveries import PACKED_FILES_SCHEMA
from fleetwright.streaming import invoices, listings, workbooks
from fleetwright.streaming.arrivals import replay_as_stream
from fleetwright.streaming.sinks import SHUFFLE_PARTITIONS_KEY, Sink


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoices from all workbooks, file by file."""
    backfill = _prepare_backfill(
        spark, data_dir, landed.INVOICE_WORKBOOKS, PACKED_FILES_SCHEMA, "file_name"
    )
    return workbooks.start_invoice_ingest(*backfill).drained()


def stream_monthly_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate maintenance per vehicle and month from the invoice stream."""
    return invoices.monthly_maintenance(
        *_prepare_invoice_backfill(spark, data_dir)
    ).drained()


def stream_vehicle_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the vehicle master and disposal status from the invoice stream."""
    return invoices.vehicle_master(
        *_prepare_invoice_backfill(spark, data_dir)
    ).drained()


def stream_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update active fleet size and mean invoice amount per city and month."""
    return invoices.city_activity(*_prepare_invoice_backfill(spark, data_dir)).drained()


def stream_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for vehicle-months whose maintenance exceeds a precomputed cap."""
    history_df = monthly_maintenance(landed.invoices(spark, data_dir)).select(
        "maintenance"
    )
    (cap,) = maintenance_caps(materialize(history_df), Scenario().cap_quantile)
    return invoices.start_cost_alerts(
        *_prepare_invoice_backfill(spark, data_dir), cap
    ).drained()


def stream_dormant_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle inactivity gaps of at least eight months, with any reactivation month."""
    return invoices.dormant_vehicles(
        *_prepare_invoice_backfill(spark, data_dir)
    ).drained()


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a price model, then use it to score each listing update."""
    model_path = filesystem.join(create_scratch_dir(spark), PRICE_MODEL_FILE)
    fit_price_model(plausible_listings(landed.listings(spark, data_dir))).save(
        spark, model_path
    )
    updates_df, sink = _prepare_backfill(
        spark, data_dir, landed.LISTING_UPDATES, schemas.LISTING_UPDATES, "updated_at"
    )
    return listings.start_price_scoring(updates_df, sink, model_path).drained()


def _prepare_invoice_backfill(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sink]:
    return _prepare_backfill(
        spark, data_dir, landed.INVOICES, schemas.INVOICES, "received_at"
    )


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table: str, schema: schemas.Schema, arrival: str
) -> tuple[DataFrame, Sink]:
    """Return a landed table as a stream and a new sink with state partitions sized to the input."""
    path = landed.table_path(data_dir, table)
    estimated_partitions = estimate_partition_count(
        landed.read_checked(spark, path, schema)
    )
    num_partitions = min(
        estimated_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    sink = Sink(create_scratch_dir(spark), state_partitions=num_partitions)
    return replay_as_stream(spark, path, schema, arrival), sink
