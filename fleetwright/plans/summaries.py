"""Helpers for building small summary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwright.schemas import Schema, to_ddl


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def summary_rows(df: DataFrame, summaries: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute one output row per mapping of global aggregates, in a single pass.

    Unlike a grouped aggregation, this returns every row even if the input is empty.
    """
    structs = [F.struct(*alias_columns(summary)) for summary in summaries]
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def over_global_window(function: Column, *order_by: Column | str) -> Column:
    """Apply a window function over an unpartitioned window, sorted by ``order_by`` if given.

    It runs in one task, so use it only where the row count is bounded regardless of input size,
    such as deciles, models or a top ten. For anything larger, use :mod:`.ordering`.
    """
    return function.over(
        Window.orderBy(*order_by) if order_by else Window.partitionBy()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, without Python workers."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
