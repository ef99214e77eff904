"""A merge-on-read sink that adds upsert support to plain Parquet.

Each numbered version writes only its changed rows to its own folder, and readers take the latest
row for each key. A version is committed once its write completes. Rewriting a version overwrites
it, so a job can retry its last step after a restart without losing or duplicating rows.
The table is periodically compacted into a full snapshot to keep reads fast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwright.schemas import Schema, to_ddl
from fleetwright.sources import filesystem
from fleetwright.sources.landed import check_columns

_WHOLE, _CHANGES = "whole", "changes"
_CHANGE_COLUMNS = {"_version": "bigint", "_deleted": "boolean"}


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one row per non-null key. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    schema: Schema
    compact_every: int = 16

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        snapshot_version, change_versions = self._parts(None)
        return max([snapshot_version, *change_versions])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest."""
        return self._combine(*self._parts(version))

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        if not filesystem.is_complete(self.spark, self._folder(_CHANGES, version)):
            return self._read_whole(version)
        return self._kept(self._read_changes([version]))

    def upsert(self, version: int, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key, and remove keys matching ``delete``.

        ``df`` may be derived from earlier versions of this table.
        """
        if version < max(self.latest_version(), 0):
            raise ValueError(f"{self.path} has moved past version {version}")
        is_deleted = (
            F.lit(False) if delete is None else F.coalesce(delete, F.lit(False))
        )
        changes = df.withColumns(
            {"_version": F.lit(version).cast("long"), "_deleted": is_deleted}
        )
        changes = check_columns(changes, {**self.schema, **_CHANGE_COLUMNS}, self.path)

        snapshot_version, change_versions = self._parts(version - 1)
        if snapshot_version < 0:
            self._write(_WHOLE, version, self._kept(changes))
            return
        self._write(_CHANGES, version, changes)
        if len(change_versions) + 1 >= self.compact_every:
            self._write(
                _WHOLE,
                version,
                self._combine(snapshot_version, [*change_versions, version]),
            )

    def superseded_paths(self, oldest_needed: int) -> list[str]:
        """List folders a retention job can delete without affecting ``oldest_needed`` or later."""
        snapshot_version, _ = self._parts(oldest_needed)
        return [
            self._folder(kind, version)
            for kind, max_version in (
                (_WHOLE, snapshot_version - 1),
                (_CHANGES, snapshot_version),
            )
            for version in self._finished(kind, max_version)
        ]

    def _folder(self, kind: str, version: int) -> str:
        return filesystem.join(self.path, kind, f"{version:012d}")

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").options(**filesystem.SUCCESS_MARKER_OPTIONS)
        writer.parquet(self._folder(kind, version))

    def _finished(self, kind: str, max_version: int | None) -> Iterator[int]:
        """Yield committed versions of one kind up to ``max_version``, newest first."""
        names = filesystem.list_names(self.spark, filesystem.join(self.path, kind))
        for version in sorted(
            (int(name) for name in names if name.isdigit()), reverse=True
        ):
            in_range = max_version is None or version <= max_version
            if in_range and filesystem.is_complete(
                self.spark, self._folder(kind, version)
            ):
                yield version

    def _parts(self, version: int | None) -> tuple[int, list[int]]:
        """Return the latest snapshot version (or -1) and later change versions, up to ``version``."""
        snapshot_version = next(self._finished(_WHOLE, version), -1)
        return snapshot_version, list(
            takewhile(snapshot_version.__lt__, self._finished(_CHANGES, version))
        )

    def _read_whole(self, version: int) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._folder(_WHOLE, version)
        )

    def _read_changes(self, versions: list[int]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.schema, **_CHANGE_COLUMNS}))
        return reader.parquet(
            *[self._folder(_CHANGES, version) for version in versions]
        )

    def _kept(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("_deleted")).select(*self.schema)

    def _combine(self, snapshot_version: int, change_versions: list[int]) -> DataFrame:
        if snapshot_version < 0:
            return self.spark.createDataFrame([], to_ddl(self.schema)).limit(0)
        snapshot = self._read_whole(snapshot_version)
        if not change_versions:
            return snapshot
        changes = self._read_changes(change_versions)
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        latest_changes = changes.withColumn("_age", version_rank).filter("_age = 1")
        unchanged = snapshot.join(
            changes.select(*self.key), list(self.key), "left_anti"
        )
        return self._kept(latest_changes).unionByName(unchanged)
