"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module builds a
log-scale histogram to find the few buckets that contain the target ranks. Only those buckets are
refined: they are subdivided while they exceed the row limit, then counted by distinct value.
Each pass is a scan with map-side aggregation, and two passes are usually enough.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.exact import finite_or_null
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.scratch import materialize

# These three constants bound how much one task sorts. At 128 buckets per factor of e, all finite
# doubles fall into 182,000 buckets, and monetary amounts into a few thousand.
BUCKETS_PER_LOG_UNIT = 128
NUM_SUB_BUCKETS = 4096
MAX_BUCKET_ROWS = 250_000


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    count_col: str | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Compute quantiles of a column's finite values, interpolated at position ``q * (n - 1)``.

    Returns one row per group with a finite value: the ``by`` columns, ``n`` as ``count_col`` if
    given, and a column per entry of ``probabilities``. ``df`` is read more than once, so
    materialize it first if it is expensive to compute.
    """
    if not all(0 <= q <= 1 for q in probabilities.values()):
        raise ValueError(
            f"quantiles must lie between 0 and 1, got {dict(probabilities)}"
        )
    positions = {
        name: (F.col("_population") - 1) * Decimal(str(round(q, 15)))
        for name, q in probabilities.items()
    }
    has_target_rank = _covers_any_position(positions.values())

    value = F.col("_value")
    values = (
        df.select(*by, finite_or_null(F.col(column).cast("double")).alias("_value"))
        .filter(value.isNotNull())
        .withColumn(
            "_cell",
            F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT),
        )
    )
    buckets = materialize(_build_histogram(values, by).filter(has_target_rank))
    while (largest_size := _max_mixed_bucket_size(buckets)) > max_bucket_rows:
        split_key = F.width_bucket(value, "_low", "_high", F.lit(NUM_SUB_BUCKETS))
        buckets = materialize(
            _split_buckets(buckets, values, split_key, by).filter(has_target_rank)
        )
    if largest_size:
        buckets = _split_buckets(buckets, values, value, by).filter(has_target_rank)

    quantile_aggs = [
        _interpolate(position).alias(name) for name, position in positions.items()
    ]
    count_aggs = [F.max("_population").alias(count_col)] if count_col else []
    return (
        buckets.groupBy(*by, "_population")
        .agg(*count_aggs, *quantile_aggs)
        .drop("_population")
    )


def medians(df: DataFrame, column: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``by`` columns and each group's exact median as column ``name``."""
    return quantiles(df, column, {name: 0.5}, by)


def collect_quantiles(
    df: DataFrame, column: str, *probabilities: float
) -> list[float | None]:
    """Collect global quantiles to the driver. All are None if the column has no finite values."""
    named_probabilities = {
        f"_quantile_{index}": q for index, q in enumerate(probabilities)
    }
    return list(
        quantiles(df, column, named_probabilities).first()
        or [None] * len(probabilities)
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _build_histogram(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each group's buckets, with the group size and the row count of preceding buckets."""
    group_window = Window.partitionBy(*by)
    buckets = values.groupBy(*by, "_cell").agg(*_bucket_aggregates())
    return buckets.withColumns(
        {
            "_population": F.sum("_rows").over(group_window),
            "_before": F.sum("_rows").over(group_window.orderBy("_cell"))
            - F.col("_rows"),
        }
    )


def _split_buckets(
    buckets: DataFrame, values: DataFrame, split_key: Column, by: Sequence[str]
) -> DataFrame:
    """Subdivide buckets by ``split_key``, which must be non-decreasing in the value."""
    bucket_values = join_lookup(
        values, buckets.drop("_rows"), [*by, "_cell"], "inner"
    ).filter(F.col("_value").between(F.col("_low"), F.col("_high")))
    sub_buckets = bucket_values.groupBy(
        *by, "_cell", "_population", "_before", split_key.alias("_part")
    ).agg(*_bucket_aggregates())
    running_count = F.sum("_rows").over(
        Window.partitionBy(*by, "_before").orderBy("_low")
    )
    offset = F.col("_before") + running_count - F.col("_rows")
    return sub_buckets.withColumn("_before", offset).drop("_part")


def _max_mixed_bucket_size(buckets: DataFrame) -> int:
    """Return the row count of the largest bucket with multiple distinct values, or 0 if none."""
    largest = (
        buckets.filter("_low < _high").orderBy(F.desc("_rows")).select("_rows").first()
    )
    return largest[0] if largest else 0


def _covers_position(position: Column) -> Column:
    """Check whether a bucket holds the value at the floor or ceiling of a zero-based position."""
    return (position > F.col("_before") - 1) & (
        position < F.col("_before") + F.col("_rows")
    )


def _covers_any_position(positions: Iterable[Column]) -> Column:
    return reduce(operator.or_, map(_covers_position, positions))


def _interpolate(position: Column) -> Column:
    neighbour = F.when(_covers_position(position), F.col("_low"))
    lower, upper = F.min(neighbour), F.max(neighbour)
    return lower + (upper - lower) * (position % 1).cast("double")
