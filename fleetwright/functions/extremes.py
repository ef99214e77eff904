"""Argmax and argmin aggregates with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _min_struct_by(
    sort_key: Column, key_col: str, extra_cols: tuple[str, ...]
) -> Column:
    return F.min(
        F.when(
            sort_key.isNotNull(),
            F.struct(sort_key.alias("_order"), key_col, *extra_cols),
        )
    )


def arg_max(metric_col: str, key_col: str, *extra_cols: str) -> Column:
    """Aggregate function: return a struct of the given columns from the row with the max metric.

    Null metrics are ignored and ties are broken by the smallest key. Null if no row qualifies.
    """
    return _min_struct_by(-F.col(metric_col), key_col, (metric_col, *extra_cols))


def arg_min(metric_col: str, key_col: str, *extra_cols: str) -> Column:
    """Aggregate function: like :func:`arg_max`, but for the minimum metric."""
    return _min_struct_by(F.col(metric_col), key_col, (metric_col, *extra_cols))
