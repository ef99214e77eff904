"""Output datasets, each defined by a name, schema and file format within an output folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetwright.schemas import Schema, to_ddl
from fleetwright.sources import filesystem
from fleetwright.sources.landed import check_columns


class MissingOutputError(FileNotFoundError):
    """Raised when an upstream job's output is missing, incomplete or stale."""


@dataclass(frozen=True)
class Dataset:
    """A dataset that is overwritten on each write and readable only once the write completes."""

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()

    file_format: ClassVar[str]
    write_options: ClassVar[dict[str, str]] = {}
    read_options: ClassVar[dict[str, str]] = {}

    def path(self, folder: str) -> str:
        """Return the dataset's path within the output folder."""
        return filesystem.join(folder, self.name)

    def is_stored(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the dataset has been written completely."""
        return filesystem.is_complete(spark, self.path(folder))

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write the declared columns. Row order is preserved across part files sorted by name."""
        self._writer(rows).option("partitionOverwriteMode", "static").save(
            self.path(folder)
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the dataset with its declared schema."""
        if not self.is_stored(spark, folder):
            raise MissingOutputError(
                f"{self.name} is missing or unfinished in {folder}"
            )
        reader = spark.read.format(self.file_format).options(**self.read_options)
        return (
            reader.schema(to_ddl(self.schema))
            .load(self.path(folder))
            .select(*self.schema)
        )

    def publish(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write the rows, then read them back from storage."""
        self.write(rows, folder)
        return self.read(rows.sparkSession, folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = check_columns(rows, self.schema, self.name)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = (
            rows.write.partitionBy(*self.partition_by)
            if self.partition_by
            else rows.write
        )
        options = {**filesystem.SUCCESS_MARKER_OPTIONS, **self.write_options}
        return writer.format(self.file_format).mode("overwrite").options(**options)


class ParquetTable(Dataset):
    """A Parquet table for downstream jobs and SQL queries."""

    file_format = "parquet"


class CsvExport(Dataset):
    """UTF-8 CSV with a header. Round-trips any text, whitespace, nulls and empty strings."""

    file_format = "csv"
    _dialect = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
    write_options = {
        **_dialect,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes
    # them when nullValue is set to something else, here a Unicode non-character.
    read_options = {
        **_dialect,
        "multiLine": "true",
        "nullValue": "\uffff",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }


class JsonExport(Dataset):
    """A JSON Lines export for nested summaries."""

    file_format = "json"
    write_options = {"ignoreNullFields": "false"}
    read_options = {"mode": "FAILFAST"}


class MonthlyPartitionedTable(ParquetTable):
    """A table partitioned by one month column, whose partitions are overwritten independently."""

    def is_stored(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the table path exists. Partitions are staged and moved in on commit."""
        return filesystem.exists(spark, self.path(folder))

    def replace_months(
        self, rows: DataFrame, folder: str, months: Sequence[str]
    ) -> DataFrame:
        """Overwrite the given month partitions with ``rows``, then read those partitions back."""
        spark, path = rows.sparkSession, self.path(folder)
        (month_col,) = self.partition_by
        existing_partitions = filesystem.list_names(spark, path)
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(path)
        # Dynamic partition overwrite skips months with no incoming rows, so clear those explicitly.
        for month in months:
            partition = f"{month_col}={month}"
            if (
                partition in existing_partitions
                and rows.filter(F.col(month_col) == month).isEmpty()
            ):
                empty_df = rows.select(*self.schema).drop(month_col).limit(0)
                empty_df.write.mode("overwrite").parquet(
                    filesystem.join(path, partition)
                )
        return self.read(spark, folder).filter(F.col(month_col).isin(*months))
