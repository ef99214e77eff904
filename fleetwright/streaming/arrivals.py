"""Streaming readers and deduplication for landing tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.plans.parallel import estimate_size_bytes
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.schemas import Schema, to_ddl
from fleetwright.sources import filesystem, landed

BATCH_BYTES = 8 * 2**30

_DEDUPLICATION_SALTS = 64


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a folder of Parquet files as a stream, processing each file once.

    Each micro-batch takes as many files as fit into ``batch_bytes``, and at least one.
    """
    filesystem.require_exists(spark, folder)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, **filesystem.UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.schema(to_ddl(schema)).parquet(str(folder))


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    arrival_column: str,
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a landing table in micro-batches of bounded size to backfill a streaming job.

    A table with enough files is streamed in place. One with fewer files than batches is first
    range-partitioned by ``arrival_column`` into a scratch folder.
    """
    df = landed.read_checked(spark, path, schema)
    num_batches = max(min_batches, math.ceil(estimate_size_bytes(df) / batch_bytes))
    if _count_input_files(df) < num_batches:
        num_partitions = num_batches * math.ceil(
            spark.sparkContext.defaultParallelism / 2
        )
        path = filesystem.join(create_scratch_dir(spark), "parts")
        df.repartitionByRange(num_partitions, arrival_column).write.parquet(path)
    replay_df = spark.read.schema(to_ddl(schema)).parquet(path)
    # Allow half a file of headroom so that slightly uneven file sizes do not add an extra batch.
    target_bytes = estimate_size_bytes(replay_df) * (
        1 / min_batches + 0.5 / _count_input_files(replay_df)
    )
    return read_parquet_stream(
        spark, path, schema, min(batch_bytes, math.ceil(target_bytes))
    )


def _count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM to avoid transferring their names to Python."""
    return len(df._jdf.inputFiles())


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by key, emitting each key in its first batch however late duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one
    task. A salted first pass leaves at most one row per key and salt for the second pass.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % _DEDUPLICATION_SALTS)
    return (
        salted.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_columns))
    )
