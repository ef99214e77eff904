"""Read delivered files as ``file_name`` and ``content`` rows, and represent their parse results.

A delivery is either a folder of files, at any depth, or the same files packed into a Parquet table
whose name ends in ``.parquet``. Packing avoids the cost of listing millions of files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.plans.scratch import materialize
from fleetwright.schemas import Schema, to_ddl
from fleetwright.sources import filesystem, inventory

# File-level outcomes, followed by record-level outcomes for valid files.
OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
ACCEPTED, REJECTED = "accepted", "rejected"

QUARANTINE_SCHEMA = {
    "file_name": "string",
    "outcome": "string",
    "reason": "string",
    "record_number": "int",
    "record": "string",
}

PACKED_FILES_SCHEMA = {"file_name": "string", "content": "binary"}

_BINARY_FILE_MAX_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"


def is_packed(path: str) -> bool:
    """Return whether a delivery is a Parquet table of packed files rather than a folder."""
    return str(path).rstrip("/").endswith(".parquet")


def _within_size_limit(spark: SparkSession) -> Column:
    return F.col("length") <= int(spark.conf.get(_BINARY_FILE_MAX_LENGTH_KEY))


def _load_binary_files(spark: SparkSession, reader, path: str) -> DataFrame:
    filesystem.require_exists(spark, path)
    if is_packed(path):
        return reader.schema(to_ddl(PACKED_FILES_SCHEMA)).parquet(str(path))
    return (
        inventory.scan_files(spark, path, reader)
        .filter(_within_size_limit(spark))
        .select(*PACKED_FILES_SCHEMA)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file that can be read in full. Raise if the delivery does not exist."""
    return _load_binary_files(spark, spark.read, path)


def stream_files(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the same files as :func:`read_files`, processing each file once."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **filesystem.UNLIMITED_FILE_AGE_OPTIONS
    )
    return _load_binary_files(spark, reader, path)


def record_outcome(reason: Column) -> Column:
    """Return ``ACCEPTED`` if the rejection reason is null, otherwise ``REJECTED``."""
    return F.when(reason.isNull(), ACCEPTED).otherwise(REJECTED)


@dataclass(frozen=True)
class ParsedFiles:
    """The result of one parsing pass: one status row per file and one row per record.

    ``rows`` has the columns of ``QUARANTINE_SCHEMA`` and of ``schema``. The latter are only
    meaningful for accepted records.
    """

    rows: DataFrame
    schema: Schema

    def materialized(self) -> ParsedFiles:
        """Materialize the rows so that downstream views and filters do not reparse the files."""
        return replace(self, rows=materialize(self.rows))

    def with_unreadable(self, files: DataFrame) -> ParsedFiles:
        """Add unparsed files, given by ``file_name`` and ``reason``, as ``UNREADABLE`` rows."""
        unreadable_files = files.withColumn("outcome", F.lit(UNREADABLE))
        return replace(
            self, rows=self.rows.unionByName(unreadable_files, allowMissingColumns=True)
        )

    def with_rest_of(self, delivery: str) -> ParsedFiles:
        """Add the empty, hidden and oversized files that :func:`read_files` skips."""
        if is_packed(delivery):
            return self
        spark = self.rows.sparkSession
        reason = F.lit(f"the file is larger than {_BINARY_FILE_MAX_LENGTH_KEY}").alias(
            "reason"
        )
        oversized = (
            inventory.scan_files(spark, delivery)
            .filter(~_within_size_limit(spark))
            .select("file_name", reason)
        )
        return self.with_unreadable(
            inventory.find_skipped_files(spark, delivery).unionByName(oversized)
        )

    def accepted(self, *extra_columns: str) -> DataFrame:
        """Return the accepted records with their typed columns."""
        return self.rows.filter(F.col("outcome") == ACCEPTED).select(
            *self.schema, *extra_columns
        )

    def set_aside(self) -> DataFrame:
        """Return the invalid files and rejected records to quarantine, each with its reason."""
        return self.rows.filter(~F.col("outcome").isin(OK, ACCEPTED)).select(
            *QUARANTINE_SCHEMA
        )

    def audit(self) -> DataFrame:
        """Return one row per file with its status and its accepted and rejected record counts."""
        outcome = F.col("outcome")

        def count_outcome(value: str) -> Column:
            return F.count_if(outcome == value)

        status = (
            F.when(count_outcome(UNREADABLE) > 0, UNREADABLE)
            .when(count_outcome(MISSING_COLUMNS) > 0, MISSING_COLUMNS)
            .otherwise(OK)
        )
        return self.rows.groupBy("file_name").agg(
            status.alias("status"),
            count_outcome(ACCEPTED).alias("rows_accepted"),
            count_outcome(REJECTED).alias("rows_rejected"),
        )
