"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.plans.lookup import join_lookup


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Sanitise a text column for Python: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact join key for results derived from a row's text.

    Ids may be null or duplicated. Identical texts with different ids get different keys, which
    avoids a hot key.
    """
    return F.struct(
        column(id_column).alias("id"), F.xxhash64(column(text_column)).alias("digest")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(existing.endswith(name) for existing in existing_names):
        name += "_"
    return name


def join_results(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns of ``df`` from ``results_df``, which has at most one row per ``key``.

    ``build_columns`` receives the matching row of ``results_df`` as a struct, or null if unmatched.
    """
    key_name = unique_column_name(df, "key")
    result_name = unique_column_name(df, "found")
    values = F.struct(*[name for name in results_df.columns if name != "key"])
    lookup = results_df.select(F.col("key").alias(key_name), values.alias(result_name))
    joined = join_lookup(df.withColumn(key_name, key), lookup, [key_name])
    return joined.withColumns(dict(build_columns(F.col(result_name)))).drop(
        key_name, result_name
    )


def filter_by_ids(df: DataFrame, id_column: str, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join against a single-column DataFrame of ids."""
    name = unique_column_name(df, "id")
    return df.join(ids.toDF(name), column(id_column) == F.col(name), how)
