"""Rank-based recency, frequency and monetary (RFM) scores and rule-based asset tiers.

A score is a vehicle's bin in a fleet-wide ranking. Ties are broken by vehicle id, so bins stay
balanced even when most vehicles share a value. Scoring only needs the lower edge of each bin,
so the ranking runs on a narrow projection and the full table is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.exact import rounded_mean
from fleetwright.operators.activity import rfm_means
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.ordering import rank_bin, with_position
from fleetwright.plans.scratch import materialize

SCORE_COLUMNS = ("r_score", "f_score", "m_score")
TIER_COLUMNS = (*SCORE_COLUMNS, "rfm_total", "asset_tier")


def _score_sort_keys() -> dict[str, Column]:
    """Return a struct sort key per score that orders vehicles from lowest to highest score."""
    measures = (0 - F.col("recency_months"), F.col("frequency"), F.col("monetary"))
    return {
        score: F.struct(measure.cast("double").alias("value"), "vehicle_id")
        for score, measure in zip(SCORE_COLUMNS, measures)
    }


def compute_bin_edges(
    features: DataFrame, bins: int = 4, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``<score>_edges`` per group: the lowest sort key of each bin after the first."""
    sort_keys = (
        features.select(
            *by,
            *[sort_key.alias(score) for score, sort_key in _score_sort_keys().items()],
        )
        .unpivot(list(by), list(SCORE_COLUMNS), "score", "standing")
        .select(*by, "score", "standing.*")
    )
    ranked = with_position(sort_keys, ["value", "vehicle_id"], [*by, "score"])
    position = F.col("position")
    group_size = F.col("population")
    current_bin = rank_bin(position, group_size, bins)
    bin_starts = ranked.filter(current_bin > rank_bin(position - 1, group_size, bins))
    edge = F.struct(
        current_bin.alias("bin"), F.struct("value", "vehicle_id").alias("standing")
    )
    edges = [
        F.collect_list(F.when(F.col("score") == score, edge)).alias(f"{score}_edges")
        for score in SCORE_COLUMNS
    ]
    return materialize(bin_starts.groupBy(*by).agg(*edges))


def asset_tier(bins: int = 4) -> Column:
    """Return the rule-based tier. Active and high-spend both start at the upper half of the bins."""
    threshold = bins // 2 + 1
    is_active = F.col("r_score") + F.col("f_score") >= 2 * threshold
    is_high_spend = F.col("m_score") >= threshold
    return (
        F.when(is_active & is_high_spend, "high_spend_active")
        .when(is_active, "low_cost_healthy")
        .when(is_high_spend, "high_cost_dormant")
        .otherwise("low_activity_review")
    )


def apply_bin_edges(
    features: DataFrame, edges: DataFrame, bins: int = 4, by: Sequence[str] = ()
) -> DataFrame:
    """Add the RFM scores, their total and the tier by comparing each vehicle with the bin edges."""
    scores = []
    for score, sort_key in _score_sort_keys().items():
        score_edges = [F.get(f"{score}_edges", i) for i in range(bins - 1)]
        candidate_bins = [
            F.when(sort_key >= edge["standing"], edge["bin"]) for edge in score_edges
        ]
        scores.append(F.greatest(F.lit(1), *candidate_bins).alias(score))
    scored = join_lookup(features, edges, by).select(*features.columns, *scores)
    total = sum(map(F.col, SCORE_COLUMNS))
    return scored.withColumns({"rfm_total": total, "asset_tier": asset_tier(bins)})


def with_tiers(features: DataFrame, bins: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Score and tier every vehicle by its exact rank. ``features`` is read more than once."""
    return apply_bin_edges(features, compute_bin_edges(features, bins, by), bins, by)


def group_profile(vehicles: DataFrame, group_col: str) -> DataFrame:
    """Return vehicle count, RFM means and churn rate per tier or cluster, highest churn first."""
    profiles = (
        vehicles.filter(F.isnotnull(group_col))
        .groupBy(group_col)
        .agg(
            F.count("*").alias("vehicle_cnt"),
            *rfm_means(3),
            rounded_mean("churned", 3).alias("churn_rate"),
        )
    )
    return profiles.orderBy(F.desc("churn_rate"), group_col)


def tier_cluster_agreement(vehicles: DataFrame) -> DataFrame:
    """Cross-tabulate tiers and clusters, with vehicle counts, churn counts and shares."""
    crosstab = (
        vehicles.filter(F.isnotnull("cluster"))
        .groupBy("asset_tier", "cluster")
        .agg(F.count("*").alias("vehicle_cnt"), F.sum("churned").alias("churned_cnt"))
    )

    def share_of(group_col: str) -> Column:
        return F.col("vehicle_cnt") / F.sum("vehicle_cnt").over(
            Window.partitionBy(group_col)
        )

    return crosstab.withColumns(
        {"tier_share": share_of("asset_tier"), "cluster_share": share_of("cluster")}
    )
