"""Lookup joins that add per-group or global values to a large, skewed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.mapping import map_lookup
from fleetwright.plans.parallel import estimate_size_bytes
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import create_small_table

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
_NUM_SALT_BUCKETS = 32

# Spark scans a literal map linearly for every row, so larger mappings use a join instead.
_MAX_LITERAL_MAP_SIZE = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using null-safe equality.

    A lookup within the broadcast threshold is broadcast, so hot keys in ``df`` are never shuffled
    to one task. Spark estimates an aggregate to be about as large as its input, so a lookup that
    seems too large is materialized and checked again. If it is still too large, both sides get a
    new shuffle, which adaptive query execution (AQE) needs to split skewed partitions. If AQE skew
    join handling is disabled, the join keys are salted instead.

    Without join keys, ``lookup`` must have at most one row, whose values are added to every row.
    """
    if not on:
        values = lookup.select(F.struct(*lookup.columns)).scalar()
        return df.withColumn("_values", values).select(*df.columns, "_values.*")

    can_broadcast = fits_broadcast(lookup)
    if not can_broadcast:
        lookup = materialize(lookup)
        can_broadcast = fits_broadcast(lookup)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    lookup = lookup.withColumnsRenamed(key_aliases)
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if can_broadcast:
        lookup = F.broadcast(lookup)
    elif not _is_skew_join_enabled(df):
        # Derive the salt from the row's content so that it is deterministic across task retries.
        df = df.withColumn(
            "_salt", F.pmod(F.hash(F.struct("*").cast("string")), _NUM_SALT_BUCKETS)
        )
        lookup = lookup.withColumn(
            "_lookup_salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
        )
        conditions.append(F.col("_salt") == F.col("_lookup_salt"))
        return df.join(lookup, conditions, how).drop(
            "_salt", "_lookup_salt", *key_aliases.values()
        )
    return df.join(lookup, conditions, how).drop(*key_aliases.values())


def _is_skew_join_enabled(df: DataFrame) -> bool:
    return all(
        df.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_JOIN_SETTINGS
    )


def with_mapped_column(
    df: DataFrame, name: str, key: Column, mapping: Mapping[str, float], default: float
) -> DataFrame:
    """Add column ``name`` by looking up ``key`` in a mapping of any size, with a default."""
    if len(mapping) <= _MAX_LITERAL_MAP_SIZE:
        return df.withColumn(name, map_lookup(key, mapping, default).cast("double"))
    lookup = create_small_table(
        df.sparkSession, list(mapping.items()), {"_key": "string", name: "double"}
    )
    joined = join_lookup(df.withColumn("_key", key), lookup, ["_key"])
    return joined.withColumn(name, F.coalesce(name, F.lit(default))).drop("_key")


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in any projection or filter."""
    return df.agg(aggregate).scalar()
