"""Data loading and preparation steps shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import curated, risk
from fleetwright.operators import activity, costs
from fleetwright.plans.scratch import materialize
from fleetwright.settings import Windows
from fleetwright.sources import landed

WINDOWS = Windows()


def load_maintenance_panel(
    spark: SparkSession,
    data_dir: str,
    first: str = WINDOWS.observe_start,
    last: str = WINDOWS.outcome_end,
) -> DataFrame:
    """Load monthly maintenance for a month range, reading only the invoices in that range."""
    return costs.maintenance_between(landed.invoices(spark, data_dir), first, last)


def load_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) features per vehicle, materialized for reuse."""
    features_df = activity.rfm_features(
        load_maintenance_panel(spark, data_dir, last=WINDOWS.observe_end)
    )
    return materialize(features_df.select("vehicle_id", *activity.RFM_COLUMNS))


def load_rfm_with_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_rfm_features`, but also read the outcome window to add the churn label."""
    features_df = activity.labelled_features(load_maintenance_panel(spark, data_dir))
    return materialize(
        features_df.select("vehicle_id", *activity.RFM_COLUMNS, "churned")
    )


def run_feature_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the curated fleet tables to ``output_dir`` and run the feature job on them."""
    curated.store_fleet_tables(
        landed.invoices(spark, data_dir), output_dir, with_disposal=False
    )
    return risk.asset_features(spark, output_dir)
