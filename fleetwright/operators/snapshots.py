"""Month-end tier snapshots and month-over-month tier transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.exact import cents
from fleetwright.functions.months import (
    format_month,
    month_index,
    month_label,
    parse_month,
)
from fleetwright.operators.activity import RFM_COLUMNS
from fleetwright.operators.costs import filter_month_range
from fleetwright.operators.tiers import with_tiers
from fleetwright.plans.scratch import materialize

ABSENT = "absent"


def rolling_snapshots(
    vehicle_months: DataFrame,
    first_anchor: str,
    last_anchor: str,
    window_months: int = 18,
    bins: int = 4,
) -> DataFrame:
    """Compute RFM features, scores and tier per anchor month and vehicle.

    Each anchor covers the trailing ``window_months``, including itself, and is ranked separately.
    """
    first_idx = parse_month(first_anchor)
    last_idx = parse_month(last_anchor)
    if first_idx > last_idx:
        raise ValueError(f"anchor {first_anchor} lies after anchor {last_anchor}")
    panel = filter_month_range(
        vehicle_months, format_month(first_idx - window_months + 1), last_anchor
    )

    month = F.col("month_idx")
    anchor = F.col("anchor")
    covering_anchors = F.sequence(
        F.greatest(month, F.lit(first_idx)),
        F.least(month + (window_months - 1), F.lit(last_idx)),
    )
    # Repartition by vehicle first to avoid shuffling the exploded rows (one per month and anchor).
    features = (
        panel.repartition("vehicle_id")
        .withColumn("anchor", F.explode(covering_anchors))
        .groupBy("vehicle_id", anchor)
        .agg(
            F.min(anchor - month).cast("long").alias("recency_months"),
            F.count("*").alias("frequency"),
            (F.sum(cents("maintenance")) / 100).alias("monetary"),
        )
        .select(month_label(anchor).alias("anchor_month"), "vehicle_id", *RFM_COLUMNS)
    )
    return with_tiers(materialize(features), bins, by=["anchor_month"])


def tier_migration(
    snapshots: DataFrame, first_anchor: str, last_anchor: str
) -> DataFrame:
    """Count vehicles by previous and current tier for each anchor month after the first."""
    anchor = F.col("anchor_month")
    previous = snapshots.filter(
        (anchor >= first_anchor) & (anchor < last_anchor)
    ).select(
        month_label(month_index(anchor) + 1).alias("anchor_month"),
        "vehicle_id",
        F.col("asset_tier").alias("from_tier"),
    )
    current = snapshots.filter(
        (anchor > first_anchor) & (anchor <= last_anchor)
    ).select(anchor, "vehicle_id", F.col("asset_tier").alias("to_tier"))
    transitions = (
        previous.join(current, ["anchor_month", "vehicle_id"], "full")
        .fillna(ABSENT, ["from_tier", "to_tier"])
        .groupBy(anchor, "from_tier", "to_tier")
        .agg(F.count("*").alias("vehicle_cnt"))
    )
    from_tier_total = F.sum("vehicle_cnt").over(Window.partitionBy(anchor, "from_tier"))
    return transitions.withColumn("from_share", F.col("vehicle_cnt") / from_tier_total)
