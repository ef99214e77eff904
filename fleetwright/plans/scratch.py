"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fleetwright.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_DIR_BY_TABLE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    checkpoint_dir = filesystem.join(
        f"file:{tempfile.gettempdir()}", f"fleetwright-{uuid.uuid4().hex}"
    )
    filesystem.make_temporary_folder(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits.

    The name includes the application id, to trace directories orphaned by a killed application.
    """
    name = f"fleetwright-{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    scratch_dir = filesystem.join(get_checkpoint_dir(spark), name)
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint,
    Parquet also gives downstream steps column pruning and accurate sizes for join planning.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    path = filesystem.join(scratch_dir, "rows")
    df.write.parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_DIR_BY_TABLE[materialized] = scratch_dir
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again. Other inputs are ignored."""
    for df in dfs:
        if scratch_dir := _SCRATCH_DIR_BY_TABLE.pop(df, None):
            filesystem.remove_temporary_folder(df.sparkSession, scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
