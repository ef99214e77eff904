"""Small Python mappings as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(
    key: Column, mapping: Mapping[str, float | str], default: float | str
) -> Column:
    """Return ``mapping[key]``, or the default if the key is null or missing."""
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))
