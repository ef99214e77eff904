"""Streaming sinks that update tables with exactly-once semantics across restarts.

The checkpoint is stored next to the table, so starting a job on the same directory resumes it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetwright.sources import filesystem
from fleetwright.sources.keyed_table import KeyedTable

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State never expires, so keep it on disk in RocksDB and upload only the changelog per micro-batch.
_STATE_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query mutates shared session state, so only one query may start at a time.
_START_LOCK = threading.RLock()


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()

    def shown_as(self, transform: Callable[[DataFrame], DataFrame]) -> LiveTable:
        """Return a copy that shares this query and applies ``transform`` on read."""
        return replace(self, read=lambda: transform(self.read()))


def _upsert_all(table: KeyedTable, batch: int, rows: DataFrame) -> None:
    table.upsert(batch, rows)


@dataclass(frozen=True)
class Sink:
    """Output directory and trigger for a single streaming job.

    By default, the job processes all available data and stops. A trigger such as
    ``{"processingTime": "5 minutes"}`` keeps it running.

    ``state_partitions`` sets the number of state store partitions and defaults to the session's
    shuffle partition count. It is fixed on the first run, and every micro-batch writes to every
    partition. State is stored in RocksDB unless the session configures its own provider.
    """

    folder: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_partitions: int | None = None

    @property
    def table_path(self) -> str:
        """Path of the output table."""
        return filesystem.join(self.folder, "table")

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: tuple[str, ...],
        write_batch: Callable[[KeyedTable, int, DataFrame], None] = _upsert_all,
    ) -> LiveTable:
        """Upsert the updated rows of a streaming aggregation by key.

        The batch ID is used as the table version, so a replayed batch overwrites its own output.
        """
        spark = updates_df.sparkSession
        table = KeyedTable(spark, self.table_path, key_columns, dict(updates_df.dtypes))
        with _START_LOCK:
            writer = updates_df.writeStream.foreachBatch(
                lambda rows, batch: write_batch(table, batch, rows)
            )
            return LiveTable(
                self._start(spark, writer.outputMode("update")), table.read
            )

    def append(self, rows: DataFrame) -> LiveTable:
        """Append rows using Spark's file sink, whose metadata log hides uncommitted files."""
        spark = rows.sparkSession
        writer = rows.writeStream.format("parquet").option("path", self.table_path)
        reader = spark.read.schema(rows.schema)
        return LiveTable(
            self._start(spark, writer), lambda: reader.parquet(self.table_path)
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_path = filesystem.join(self.folder, "checkpoint")
        # A query copies the session config on start, so the overrides can be reverted right after.
        with _START_LOCK:
            overrides = {
                name: value
                for name, value in _STATE_DEFAULTS.items()
                if spark.conf.get(name, None) is None
            }
            if self.state_partitions:
                overrides[SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
            original_conf = {name: spark.conf.get(name, None) for name in overrides}
            _apply_spark_conf(spark, overrides)
            try:
                return writer.trigger(**self.trigger).start(
                    checkpointLocation=checkpoint_path
                )
            finally:
                _apply_spark_conf(spark, original_conf)


def _apply_spark_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
