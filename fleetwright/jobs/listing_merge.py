"""Incrementally update the listing table so that benchmarks use current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.operators.market import nullify_non_finite
from fleetwright.sources import filesystem
from fleetwright.sources.keyed_table import KeyedTable

# Listing versions are ordered by timestamp, with the update ID as a tiebreaker.
_VERSION_COLUMNS = ("updated_at", "update_id")


class CurrentListings:
    """The latest version of each listing, stored in a folder.

    Withdrawn listings are kept as tombstones. This prevents a late-arriving older update from
    restoring them, and makes the result independent of update order and batching.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = filesystem.join(folder, "current_listings")
        self._table = KeyedTable(spark, path, ("listing_id",), schemas.LISTING_UPDATES)

    def read(self) -> DataFrame:
        """Return active listings with their last update timestamp, or null if never updated."""
        return (
            self._table.read()
            .filter(~F.col("withdrawn"))
            .select(*schemas.LISTINGS, "updated_at")
        )

    def load(self, listings: DataFrame) -> None:
        """Load listings with unique IDs as initial versions, which any update supersedes."""
        null_version = {
            name: F.lit(None).cast(schemas.LISTING_UPDATES[name])
            for name in _VERSION_COLUMNS
        }
        self._keep_newer(
            listings.withColumns({**null_version, "withdrawn": F.lit(False)})
        )

    def merge(self, updates: DataFrame) -> None:
        """Insert, update and soft-delete listings. The merge is idempotent."""
        # Unlike a window, max_by partially aggregates hot keys before the shuffle.
        latest_record = F.max_by(
            F.struct(*schemas.LISTING_UPDATES), F.struct(*_VERSION_COLUMNS)
        )
        latest_updates = updates.groupBy("listing_id").agg(
            latest_record.alias("newest")
        )
        self._keep_newer(latest_updates.select("newest.*"))

    def _keep_newer(self, incoming: DataFrame) -> None:
        existing = self._table.read().select(
            "listing_id", F.struct(*_VERSION_COLUMNS).alias("stored")
        )
        upserts = incoming.join(existing, "listing_id", "left").filter(
            F.isnull("stored") | (F.struct(*_VERSION_COLUMNS) > F.col("stored"))
        )
        self._table.upsert(
            self._table.latest_version() + 1, nullify_non_finite(upserts)
        )
