"""Load the seven curated tables from raw invoices, listings and rentals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.operators import cities, costs, market, quality, vehicles
from fleetwright.operators.quality import TableConstraints
from fleetwright.operators.rentals import CHECKOUT_DELAY_COL, rental_activity
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import create_small_table, union_all
from fleetwright.schemas import PRICE, Schema, columns_of_type
from fleetwright.settings import CostModel, Market
from fleetwright.sources import landed
from fleetwright.sources.datasets import CsvExport, ParquetTable

INVOICES = "invoices"
LISTINGS = "listings"
RENTALS = "rentals"


@dataclass(frozen=True)
class CuratedTable:
    """A curated table's schema, sources and data quality checks."""

    name: str
    schema: Schema
    sources: tuple[str, ...]
    notes: str
    control_column: str
    rules: TableConstraints
    partition_by: tuple[str, ...] = ()

    @property
    def source_name(self) -> str:
        """The value written to the ``data_source`` column of every row."""
        return " + ".join(self.sources)

    @property
    def dataset(self) -> ParquetTable:
        """The underlying Parquet table, including the ``data_source`` column."""
        return ParquetTable(
            self.name, {**self.schema, "data_source": "string"}, self.partition_by
        )

    def write(self, rows: DataFrame, folder: str) -> None:
        """Overwrite the table."""
        self.dataset.write(
            rows.withColumn("data_source", F.lit(self.source_name)), folder
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table without the ``data_source`` column."""
        return self.dataset.read(spark, folder).drop("data_source")


VEHICLE_ASSET = CuratedTable(
    "vehicle_asset",
    schemas.VEHICLE_ASSET,
    sources=(INVOICES,),
    notes="Earliest known attributes; purchase price and date are assumptions.",
    control_column="purchase_price",
    rules=TableConstraints(["vehicle_id"], list(schemas.VEHICLE_ASSET)),
)
COST_MONTHLY = CuratedTable(
    "cost_monthly",
    schemas.COST_MONTHLY,
    sources=(INVOICES,),
    notes="Maintenance is invoiced; depreciation, insurance and parking are assumptions.",
    control_column="maintenance",
    rules=TableConstraints(
        ["vehicle_id", "month"], list(schemas.COST_MONTHLY), parent=VEHICLE_ASSET.name
    ),
    partition_by=("month",),
)
CITY_FACTOR = CuratedTable(
    "city_factor",
    schemas.CITY_FACTOR,
    sources=(INVOICES, LISTINGS),
    notes="By the workshop's city; the competitor rent is the median of the whole market.",
    control_column="fleet_size",
    rules=TableConstraints(["city_id", "month"], list(schemas.CITY_FACTOR)),
)
DISPOSAL = CuratedTable(
    "disposal",
    schemas.DISPOSAL,
    sources=(INVOICES,),
    notes="Vehicles whose last invoice precedes the disposal cutoff.",
    control_column="residual_value",
    rules=TableConstraints(
        ["vehicle_id"], list(schemas.DISPOSAL), parent=VEHICLE_ASSET.name
    ),
)
RENT_BENCHMARK = CuratedTable(
    "segment_rent_benchmark",
    schemas.RENT_BENCHMARK,
    sources=(LISTINGS,),
    notes="Uncleaned listings, with car types mapped to fleet segments.",
    control_column="sample_size",
    rules=TableConstraints(["segment"], list(schemas.RENT_BENCHMARK)),
)
RENTAL_ACTIVITY = CuratedTable(
    "rental_activity",
    schemas.RENTAL_ACTIVITY,
    sources=(RENTALS,),
    notes="Bookings as delivered, repeats included; they carry no dates.",
    control_column=CHECKOUT_DELAY_COL,
    rules=TableConstraints(["rental_id"], ["rental_id", "car_id", "state"]),
)
LISTING_TABLE = CuratedTable(
    "listing_table",
    schemas.LISTING_TABLE,
    sources=(LISTINGS,),
    notes="Uncleaned listings without their equipment flags.",
    control_column=PRICE,
    rules=TableConstraints(["listing_id"], ["listing_id", "model_key", PRICE]),
)
TABLES = (
    VEHICLE_ASSET,
    COST_MONTHLY,
    CITY_FACTOR,
    DISPOSAL,
    RENT_BENCHMARK,
    RENTAL_ACTIVITY,
    LISTING_TABLE,
)

LINEAGE = ParquetTable(
    "lineage",
    {
        **columns_of_type(
            "string", "table_name", "source_name", "source_location", "notes"
        ),
        "loaded_at": "timestamp",
    },
)
LOAD_REPORT = CsvExport(
    "load_report",
    {"table_name": "string", "row_count": "bigint", "control_total": "double"},
)
OUTPUTS = (LOAD_REPORT, LINEAGE, *[table.dataset for table in TABLES])


@dataclass(frozen=True)
class RawInputs:
    """The three raw tables, with their source locations for lineage tracking."""

    invoices: DataFrame
    listings: DataFrame
    rentals: DataFrame
    locations: Mapping[str, str]


def store_fleet_tables(
    invoices: DataFrame,
    folder: str,
    model: CostModel = CostModel(),
    with_disposal: bool = True,
) -> DataFrame:
    """Overwrite the vehicle and cost tables, and optionally the disposal table.

    Returns the city tiers used for parking costs, which are not persisted in any table.
    """
    spark = invoices.sparkSession
    master, tiers = run_concurrently(
        spark,
        lambda: materialize(vehicles.vehicle_master(invoices, model)),
        lambda: cities.parking_tiers(invoices, model),
    )
    monthly_costs = costs.cost_monthly(
        costs.monthly_maintenance(invoices), master, tiers, model
    )
    outputs = [(COST_MONTHLY, monthly_costs), (VEHICLE_ASSET, master)]
    if with_disposal:
        outputs.append((DISPOSAL, vehicles.disposals(master, model)))
    run_concurrently(
        spark, *[partial(table.write, df, folder) for table, df in outputs]
    )
    return tiers


def store_profit_inputs(
    invoices: DataFrame,
    listings: DataFrame,
    folder: str,
    model: CostModel = CostModel(),
    rents: Market = Market(),
    with_disposal: bool = True,
) -> DataFrame:
    """Overwrite only the inputs to profit estimation: the fleet tables and the rent benchmark.

    Returns the city tiers from :func:`store_fleet_tables`.
    """
    tiers, _ = run_concurrently(
        invoices.sparkSession,
        lambda: store_fleet_tables(invoices, folder, model, with_disposal),
        lambda: RENT_BENCHMARK.write(
            market.segment_rent_benchmark(listings, rents), folder
        ),
    )
    return tiers


def store_tables(
    raw: RawInputs,
    folder: str,
    model: CostModel = CostModel(),
    rents: Market = Market(),
) -> DataFrame:
    """Overwrite all seven tables, then write their lineage and :func:`load_report`."""
    spark = raw.invoices.sparkSession
    loaded_at = datetime.now(timezone.utc)

    def store_city_factor() -> None:
        rent = market.market_monthly_rent(raw.listings, rents)
        CITY_FACTOR.write(cities.city_factor(raw.invoices, rent), folder)

    run_concurrently(
        spark,
        lambda: store_fleet_tables(raw.invoices, folder, model),
        store_city_factor,
        lambda: RENT_BENCHMARK.write(
            market.segment_rent_benchmark(raw.listings, rents), folder
        ),
        lambda: RENTAL_ACTIVITY.write(rental_activity(raw.rentals), folder),
        lambda: LISTING_TABLE.write(market.listing_table(raw.listings), folder),
    )
    lineage = []
    for table in TABLES:
        location = " + ".join(str(raw.locations[source]) for source in table.sources)
        lineage.append(
            (table.name, table.source_name, location, table.notes, loaded_at)
        )
    LINEAGE.write(create_small_table(spark, lineage, LINEAGE.schema), folder)
    return LOAD_REPORT.publish(load_report(register_views(spark, folder)), folder)


def landed_locations(data_dir: str) -> dict[str, str]:
    """Map each of the three sources to its landed table path under ``data_dir``."""
    table_names = {
        INVOICES: landed.INVOICES,
        LISTINGS: landed.LISTINGS,
        RENTALS: landed.RENTALS,
    }
    return {
        source: landed.table_path(data_dir, name)
        for source, name in table_names.items()
    }


def refresh_curated_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    model: CostModel = CostModel(),
    rents: Market = Market(),
) -> DataFrame:
    """Validate the landed tables' schemas, then rebuild the curated tables."""
    raw = RawInputs(
        landed.invoices(spark, data_dir),
        landed.listings(spark, data_dir),
        landed.rentals(spark, data_dir),
        landed_locations(data_dir),
    )
    return store_tables(raw, folder, model, rents)


def register_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Offer the stored tables and ``vehicle_monthly_tco`` to SQL; return the tables by name."""
    tables = {table.name: table.dataset.read(spark, folder) for table in TABLES}
    ownership = costs.ownership_cost(
        tables[COST_MONTHLY.name], tables[VEHICLE_ASSET.name]
    )
    for name, df in {**tables, costs.OWNERSHIP_VIEW: ownership}.items():
        df.createOrReplaceTempView(name)
    return tables


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each curated table's row count and control total for load reconciliation."""
    return union_all(
        quality.control_totals(table.name, tables[table.name], table.control_column)
        for table in TABLES
    )


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each declared constraint in the curated tables."""
    tables = {table.name: table.read(spark, folder) for table in TABLES}
    return quality.constraint_audit(
        tables, {table.name: table.rules for table in TABLES}
    )
