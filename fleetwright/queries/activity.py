"""Vehicle recency, frequency and monetary (RFM) features and rule-based tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import monthly
from fleetwright.operators import activity, snapshots, tiers, vehicles
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.queries.shared import (
    WINDOWS,
    load_rfm_features,
    load_rfm_with_churn_labels,
    load_maintenance_panel,
    run_feature_job,
)
from fleetwright.sources import landed

# Backfill range for the monthly refresh: observation window end to outcome window end.
_ANCHOR_MONTHS = (WINDOWS.observe_end, WINDOWS.outcome_end)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly vehicle activity and attributes for the observation and outcome windows."""
    vehicles_df = vehicles.vehicle_asset(landed.invoices(spark, data_dir))
    return activity.monthly_activity(
        load_maintenance_panel(spark, data_dir), vehicles_df
    )


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maintenance recency, frequency and spend for each observed vehicle."""
    return activity.rfm_features(
        load_maintenance_panel(spark, data_dir, last=WINDOWS.observe_end)
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent activity and second-half to first-half trend ratios per observed vehicle."""
    return activity.trend_features(
        load_maintenance_panel(spark, data_dir, last=WINDOWS.observe_end)
    )


def asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return features, attributes and churn label per observed vehicle."""
    return run_feature_job(spark, data_dir, create_scratch_dir(spark))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count and churn rate of the observed cohort."""
    return activity.cohort_summary(
        activity.labelled_features(load_maintenance_panel(spark, data_dir))
    )


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM summary statistics for the observed fleet."""
    return activity.rfm_describe(load_rfm_features(spark, data_dir))


def rfm_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean RFM features between churned and retained vehicles."""
    return activity.rfm_by_churn(
        activity.labelled_features(load_maintenance_panel(spark, data_dir))
    )


def rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM quartile scores (1 to 4) and a rule-based tier to each observed vehicle."""
    return tiers.with_tiers(load_rfm_features(spark, data_dir)).select(
        "vehicle_id", *tiers.TIER_COLUMNS
    )


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count, mean RFM features and churn rate per tier, highest churn first."""
    return tiers.group_profile(
        tiers.with_tiers(load_rfm_with_churn_labels(spark, data_dir)), "asset_tier"
    )


def rolling_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nine consecutive month-end snapshots of each vehicle's RFM features and tier."""
    return monthly.refresh_snapshots(
        load_maintenance_panel(spark, data_dir),
        create_scratch_dir(spark),
        *_ANCHOR_MONTHS,
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month tier transitions, including fleet entries and exits."""
    snapshots_df = snapshots.rolling_snapshots(
        load_maintenance_panel(spark, data_dir), *_ANCHOR_MONTHS
    )
    return snapshots.tier_migration(snapshots_df, *_ANCHOR_MONTHS)
