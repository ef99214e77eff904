"""Distributed row numbers and running totals that avoid sorting a whole group in one task.

Rows are range-partitioned, which also splits skewed groups and long runs of ties. Each partition
is numbered or summed independently, then offset by the preceding partitions. Range boundaries
come from a random sample, so the partitioned data is materialized before it is reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import over_global_window


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` (the 1-based row number within the group) and ``population`` (its size).

    ``order_by`` should end with a unique key, as ties are numbered nondeterministically.
    """
    # monotonically_increasing_id() is consecutive within a partition.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by)
    partition_sizes = partitioned.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    offsets = partition_sizes.select(
        *by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last_id")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias("population"),
    )
    return join_lookup(partitioned, offsets, [*by, "_slice"]).select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias("position"), "population"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_running`` (including the current row) and ``<name>_total`` per count column.

    ``order_by`` must be unique within each group; aggregate ties first.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    partition_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_columns, result_columns = [], []
    for name in count_cols:
        offset = F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)
        running_total = F.col(f"_{name}_before") + F.sum(name).over(partition_window)
        offset_columns += [
            offset.alias(f"_{name}_before"),
            F.sum(name).over(group_window).alias(f"{name}_total"),
        ]
        result_columns += [running_total.alias(f"{name}_running"), f"{name}_total"]

    sums = partitioned.groupBy(*by, "_slice").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = sums.select(*by, "_slice", *offset_columns)
    return join_lookup(partitioned, offsets, [*by, "_slice"]).select(
        *df.columns, *result_columns
    )


def rank_bin(position: Column, group_size: Column, bins: int) -> Column:
    """Return the 1-based bin: ``max(1, ceil(bins * (position - 1) / (group_size - 1)))``.

    This is equal-width binning of the positions, unlike ``ntile``, which puts larger bins first.
    """
    span = F.greatest(group_size - 1, F.lit(1))
    ceiling = F.call_function("div", (position - 1) * bins + span - 1, span)
    return F.greatest(ceiling, F.lit(1)).cast("int")


def with_rank_bin(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``, assigning each row by rank to one of ``bins`` near-equal-sized bins."""
    bin_number = rank_bin(F.col("position"), F.col("population"), bins)
    return with_position(df, order_by, by).select(*df.columns, bin_number.alias(name))


def top_ranked(
    df: DataFrame, name: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based row number in column ``name``."""
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.withColumn(name, over_global_window(F.row_number(), *order_by))
