"""Vehicle clustering queries and comparisons with the rule-based tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.jobs import risk
from fleetwright.models import clustering
from fleetwright.operators import tiers
from fleetwright.operators.activity import RFM_COLUMNS
from fleetwright.plans.scratch import create_scratch_dir
from fleetwright.queries.shared import (
    load_rfm_features,
    load_rfm_with_churn_labels,
    run_feature_job,
)


def asset_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return RFM scores, tier and cluster per observed vehicle."""
    folder = create_scratch_dir(spark)
    run_feature_job(spark, data_dir, folder)
    return risk.asset_segmentation(spark, folder).select(
        "vehicle_id",
        *RFM_COLUMNS,
        "churned",
        *tiers.TIER_COLUMNS,
        "log_monetary",
        "cluster",
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-means (k=4) cluster assignments and standardised features for observed vehicles."""
    clustered_df = _cluster_vehicles(spark, data_dir).dropna(subset="cluster")
    return clustered_df.select("vehicle_id", *clustering.SCALED_FEATURES, "cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count, mean RFM features and churn rate per cluster, highest churn first."""
    clustered_df = clustering.with_clusters(load_rfm_with_churn_labels(spark, data_dir))
    return tiers.group_profile(clustered_df, "cluster")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster cohesion and separation."""
    return clustering.evaluate_clusters(_cluster_vehicles(spark, data_dir))


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the rule-based tiers for comparison with the clusters."""
    return clustering.tier_silhouette(
        tiers.with_tiers(load_rfm_features(spark, data_dir))
    )


def tier_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise vehicle counts and churn by tier and cluster."""
    segmented_df = clustering.with_tiers_and_clusters(
        load_rfm_with_churn_labels(spark, data_dir)
    )
    return tiers.tier_cluster_agreement(segmented_df)


def _cluster_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.with_clusters(load_rfm_features(spark, data_dir))
