"""Validate clustering and silhouette scores against NumPy reference implementations."""

import numpy as np
import pytest

from fleetwright.models import clustering
from fleetwright.models.silhouette import sampled_silhouette
from fleetwright.queries import activity_sql, clusters
from fleetwright.settings import Segmentation
from tests import by_hand
from tests.by_hand import to_pandas
from tests.support import make_df, collect_rows, run_sql, collect_sorted_rows

COORDINATES = list(clustering.SCALED_FEATURES)
RFM_SCHEMA = (
    "vehicle_id string, recency_months bigint, frequency bigint, monetary double"
)


@pytest.fixture(scope="module")
def features(data_dir):
    tiers = to_pandas(run_sql(activity_sql.RFM_TIERS, data_dir))
    return to_pandas(run_sql(activity_sql.ASSET_FEATURES, data_dir)).merge(tiers)


@pytest.fixture(scope="module")
def vehicles(spark, data_dir, features):
    return to_pandas(clusters.kmeans_clusters(spark, data_dir)).merge(features)


def test_features_are_standardised_over_vehicles_with_valid_log_spend(
    features, vehicles
):
    assert sorted(vehicles.vehicle_id) == sorted(
        features.query("monetary > -1").vehicle_id
    )
    raw = np.c_[
        vehicles.recency_months, vehicles.frequency, np.log1p(vehicles.monetary)
    ]
    np.testing.assert_allclose(
        vehicles[COORDINATES], (raw - raw.mean(0)) / raw.std(0), atol=1e-10
    )


def test_inertia_is_close_to_best_of_multiple_restarts(vehicles):
    points = vehicles[COORDINATES].to_numpy()
    labels = vehicles.cluster.to_numpy()
    best_inertia = by_hand.best_kmeans_inertia(points, 4, starts=30)
    assert by_hand.inertia(points, labels) <= 1.01 * best_inertia
    centres = vehicles.groupby("cluster")[COORDINATES].mean()
    assert (
        list(centres.index) == [0, 1, 2, 3]
        and centres.z_recency.is_monotonic_increasing
    )
    assert (
        by_hand.assign_nearest_centres(points, centres.to_numpy()) == labels
    ).mean() >= 0.995


def test_quality_metrics_match_reference(spark, data_dir, vehicles):
    points = vehicles[COORDINATES].to_numpy()
    count = len(vehicles)
    cluster_labels = vehicles.cluster.to_numpy()
    tier_labels = vehicles.asset_tier.factorize()[0]
    silhouette = by_hand.silhouette(points, cluster_labels)
    inertia = by_hand.inertia(points, cluster_labels)
    assert collect_rows(clusters.cluster_quality(spark, data_dir)) == [
        (count, count, round(silhouette, 3), round(inertia, 1))
    ]
    assert collect_rows(clusters.tier_silhouette(spark, data_dir)) == [
        (count, 4, round(by_hand.silhouette(points, tier_labels), 3))
    ]


def test_profile_matches_cluster_assignments(spark, data_dir, vehicles):
    profile = to_pandas(clusters.cluster_profile(spark, data_dir))
    assert profile.churn_rate.is_monotonic_decreasing
    groups = vehicles.groupby("cluster")
    expected = np.c_[
        groups.size(),
        groups[["recency_months", "frequency", "monetary", "churned"]].mean(),
    ]
    np.testing.assert_allclose(
        profile.set_index("cluster").sort_index(), expected, atol=0.00051
    )


def test_tier_agreement_matches_cluster_assignments(spark, data_dir, vehicles):
    key = ["asset_tier", "cluster"]
    result = (
        to_pandas(clusters.tier_cluster_agreement(spark, data_dir))
        .set_index(key)
        .sort_index()
    )
    sizes = vehicles.groupby(key).size()
    shares = [sizes / sizes.groupby(name).transform("sum") for name in key]
    np.testing.assert_allclose(
        result, np.c_[sizes, vehicles.groupby(key).churned.sum(), *shares]
    )


def test_job_reproduces_segments_from_stored_features(
    spark, data_dir, features, vehicles
):
    result = to_pandas(
        clusters.asset_segmentation(spark, data_dir).orderBy("vehicle_id")
    )
    expected = features.merge(
        vehicles[["vehicle_id", "cluster"]], how="left", sort=True
    )
    assert result.log_monetary.isna().equals(result.cluster.isna())
    for column in result.columns.drop("log_monetary"):
        assert result[column].equals(expected[column]), column


@pytest.mark.parametrize("distinct, found", [(0, 0), (1, 1), (3, 3), (4, 4), (5, 4)])
def test_cluster_count_is_limited_by_distinct_points(spark, distinct, found):
    records = [
        (f"{n}-{copy}", n, 1, 10.0)
        for n in range(distinct)
        for copy in range(1 if n else 50)
    ]
    df = make_df(spark, RFM_SCHEMA, [*records, ("refunded", 3, 1, -1.0)])
    clustered = clustering.with_clusters(df, Segmentation(starts=3))
    assert collect_sorted_rows(clustered.select("cluster").distinct()) == list(
        zip([*range(found), None])
    )


def test_silhouette_handles_singletons_identical_points_and_sampling(spark):
    def compute_silhouette(records, sample_size=5000):
        points = make_df(
            spark,
            "id bigint, g string, x double",
            [(n, *r) for n, r in enumerate(records)],
        )
        return collect_rows(
            sampled_silhouette(points, "id", "g", ["x"], sample_size, seed=1)
        )[0]

    assert compute_silhouette([("a", 0.0), ("a", 1.0), ("b", 5.0)]) == (3, 0.517)
    assert compute_silhouette([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0)]) == (
        4,
        0.0,
    )
    assert compute_silhouette([("a", 0.0), ("a", 1.0)]) == (2, None)

    values = np.random.default_rng(1).normal(size=4000)
    exact = by_hand.silhouette(values[:, None], values > 0.5)
    sampled = compute_silhouette([(str(x > 0.5), x) for x in values], sample_size=1500)
    assert sampled == (1500, pytest.approx(exact, abs=0.02))
