"""Concurrent job submission and partition sizing to improve executor utilisation."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_TARGET_PARTITION_BYTES = 128 * 2**20


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run independent Spark actions, ``at_once`` at a time (default: all), and return the results.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions so expensive per-row work uses every core."""
    if df.isStreaming:
        return df.repartition(key)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def estimate_partition_count(df: DataFrame, growth: float = 1) -> int:
    """Estimate a partition count from the input size, for a stage that AQE cannot size.

    ``growth`` is the ratio of the stage's data size to the input scan's. Small inputs get one
    partition per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        cores, math.ceil(estimate_size_bytes(df) * growth / _TARGET_PARTITION_BYTES)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file-backed table comes from file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
