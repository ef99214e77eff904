"""Incrementally update the vehicle and cost tables, one invoice delivery at a time.

Earlier deliveries are never reprocessed. Each table also stores the state that a merge needs:
the source invoice of each vehicle attribute, and the unrounded spend of each month. A late-arriving
invoice can therefore still change a vehicle's price or a city's tier, restating earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.operators import cities, costs, vehicles
from fleetwright.plans.lookup import fits_broadcast, join_lookup
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.scratch import materialize, release
from fleetwright.plans.summaries import create_small_table, union_all
from fleetwright.schemas import Schema, columns_of_type
from fleetwright.settings import CostModel
from fleetwright.sources import filesystem
from fleetwright.sources.keyed_table import KeyedTable

_FIXED_COSTS = columns_of_type("double", "depreciation", "insurance", "parking")
_VISITS = columns_of_type("bigint", "city_id", "carid")
_CITIES = {**columns_of_type("bigint", "city_id", "vehicle_cnt"), "tier": "string"}
_VEHICLES = {**schemas.VEHICLE_ASSET, **_FIXED_COSTS, **vehicles.HISTORY_SCHEMA}
_COSTS = {**schemas.COST_MONTHLY, "spend": costs.SPEND_TYPE, "outsized_spend": "double"}


class CostTables:
    """Versioned vehicle and monthly cost tables stored in a folder.

    A merge builds the next version of every table from the previous version only, then commits by
    recording the delivery in a ledger. Readers get the current version from the ledger, so a
    partial merge is never visible and the next merge overwrites the uncommitted version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: CostModel = CostModel()
    ) -> None:
        def make_table(name: str, key: tuple[str, ...], schema: Schema) -> KeyedTable:
            return KeyedTable(spark, filesystem.join(folder, name), key, schema)

        self._spark = spark
        self._model = model
        self._ledger = make_table(
            "merged_deliveries", ("delivery",), {"delivery": "string"}
        )
        self._visits = make_table("city_visits", tuple(_VISITS), _VISITS)
        self._cities = make_table("city_tiers", ("city_id",), _CITIES)
        self._vehicles = make_table("merged_vehicles", ("vehicle_id",), _VEHICLES)
        self._costs = make_table("merged_costs", ("vehicle_id", "month"), _COSTS)

    def vehicle_asset(self) -> DataFrame:
        """Return the vehicle master for all merged deliveries."""
        return self._vehicles.read(self._ledger.latest_version()).select(
            *schemas.VEHICLE_ASSET
        )

    def cost_monthly(self) -> DataFrame:
        """Return the monthly costs for all merged deliveries."""
        return self._costs.read(self._ledger.latest_version()).select(
            *schemas.COST_MONTHLY
        )

    def merge(self, delivery_id: str, invoices: DataFrame) -> bool:
        """Merge a delivery. If its ID has already been merged, do nothing and return False."""
        if not self._ledger.read().filter(F.col("delivery") == delivery_id).isEmpty():
            return False
        version = self._ledger.latest_version() + 1
        histories, _ = run_concurrently(
            self._spark,
            lambda: materialize(vehicles.vehicle_histories(invoices)),
            lambda: self._merge_cities(version, invoices),
        )
        self._merge_vehicles(version, histories)
        release(histories)
        self._merge_costs(version, costs.monthly_spend(invoices))
        self._ledger.upsert(
            version,
            create_small_table(self._spark, [(delivery_id,)], self._ledger.schema),
        )
        return True

    def _merge_cities(self, version: int, invoices: DataFrame) -> None:
        """Update each city's distinct vehicle count and recompute all city tiers."""
        # A city is included in tiering even if all of its invoices have a null vehicle ID.
        city_vehicle_pairs = materialize(
            invoices.select(*_VISITS).filter(F.isnotnull("city_id")).distinct()
        )
        visits = city_vehicle_pairs.dropna()
        existing = _prefilter_by_keys(
            self._visits.read(version - 1), visits
        ).withColumn("known", F.lit(True))
        combined = existing.unionByName(visits.withColumn("known", F.lit(False)))
        self._visits.upsert(
            version, _propagate_flag(combined, "known", *_VISITS).filter("NOT known")
        )

        partial_counts = [
            self._cities.read(version - 1).drop("tier"),
            self._visits.written_in(version).select(
                "city_id", F.lit(1).alias("vehicle_cnt")
            ),
            city_vehicle_pairs.select("city_id", F.lit(0).alias("vehicle_cnt")),
        ]
        counts = (
            union_all(partial_counts)
            .groupBy("city_id")
            .agg(F.sum("vehicle_cnt").alias("vehicle_cnt"))
        )
        self._cities.upsert(
            version, cities.assign_tiers(materialize(counts), self._model)
        )
        release(city_vehicle_pairs)

    def _merge_vehicles(self, version: int, histories: DataFrame) -> None:
        """Upsert vehicles that have a new invoice or whose home city changed tier."""
        tiers = self._cities.written_in(version).select("city_id", "tier")
        changed_tiers = tiers.join(
            self._cities.read(version - 1), tiers.columns, "left_anti"
        )
        changed_flag = F.lit(True).alias("changed")
        existing = self._vehicles.read(version - 1)
        existing = join_lookup(
            existing, changed_tiers.select("city_id", changed_flag), ["city_id"]
        )
        # Filter before the shuffle if the delivery's keys can be broadcast; otherwise filter after.
        invoiced_ids = histories.select("vehicle_id", F.lit(True).alias("invoiced"))
        if fits_broadcast(invoiced_ids):
            existing = join_lookup(existing, invoiced_ids, ["vehicle_id"]).filter(
                "invoiced OR changed"
            )

        incoming = histories.select("*", changed_flag)
        combined = existing.select(*incoming.columns).unionByName(incoming)
        affected = _propagate_flag(combined, "changed", "vehicle_id").filter("changed")
        merged = vehicles.merge_histories(affected)
        master = vehicles.with_master_columns(merged, self._model)
        self._vehicles.upsert(
            version, costs.with_fixed_costs(master, tiers, self._model)
        )

    def _merge_costs(self, version: int, spend: DataFrame) -> None:
        """Upsert vehicle-months that have a new invoice or whose fixed costs changed."""
        rates = self._vehicles.written_in(version).select("vehicle_id", *_FIXED_COSTS)
        if version == 0:
            updates = spend.join(rates, "vehicle_id")
        else:
            updates = self._changed_months(version, spend, rates)
        self._costs.upsert(
            version, updates.withColumn("maintenance", costs.spend_as_maintenance())
        )

    def _changed_months(
        self, version: int, spend: DataFrame, rates: DataFrame
    ) -> DataFrame:
        """Add new spend to the monthly totals and return rows with new invoices or changed rates."""
        existing = _prefilter_by_keys(
            self._costs.read(version - 1), rates.select("vehicle_id")
        )
        previous = existing.withColumn("rates_before", F.struct(*_FIXED_COSTS))
        # The aggregation and join share one shuffle. There are at most two rows per vehicle-month.
        combined = previous.unionByName(spend, allowMissingColumns=True).repartition(
            "vehicle_id"
        )
        monthly_totals = combined.groupBy(*self._costs.key).agg(
            F.sum("spend").cast(costs.SPEND_TYPE).alias("spend"),
            F.sum("outsized_spend").alias("outsized_spend"),
            F.sum("invoice_cnt").alias("new_invoices"),
            F.max("rates_before").alias("rates_before"),
        )
        rates_changed = ~F.struct(*_FIXED_COSTS).eqNullSafe(F.col("rates_before"))
        return monthly_totals.join(rates, "vehicle_id").filter(
            F.isnotnull("new_invoices") | rates_changed
        )


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return it unchanged.

    This avoids shuffling a large table for a small delivery. For a large delivery the semi-join
    would need its own shuffle, so unmatched rows are left for the merge to drop.
    """
    return (
        join_lookup(df, keys, keys.columns, "left_semi") if fits_broadcast(keys) else df
    )


def _propagate_flag(df: DataFrame, flag_col: str, *key_cols: str) -> DataFrame:
    """Set a flag on both the existing and incoming rows for a key if either has it set."""
    return df.withColumn(
        flag_col, F.bool_or(flag_col).over(Window.partitionBy(*key_cols))
    )
