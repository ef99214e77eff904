"""K-means on recency, frequency and log spend, used to cross-check the rule-based tiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import round_statistic
from fleetwright.models.churn_inputs import log_monetary
from fleetwright.models.encoding import Encoder, build_training_vectors
from fleetwright.models.silhouette import sampled_silhouette
from fleetwright.operators.tiers import apply_bin_edges, compute_bin_edges
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.sampling import derive_seed
from fleetwright.settings import Segmentation

# Maps each standardised feature to its source column.
SCALED_FEATURES = {
    "z_recency": "recency_months",
    "z_frequency": "frequency",
    "z_log_monetary": "log_monetary",
}

Centroids = Sequence[Sequence[float]]


def _filter_clusterable(vehicles_df: DataFrame) -> DataFrame:
    return vehicles_df.filter(F.isnotnull("log_monetary"))


def _standardise(features_df: DataFrame) -> tuple[DataFrame, Encoder]:
    vehicles_df = features_df.withColumn("log_monetary", log_monetary())
    encoder = Encoder.fit(
        _filter_clusterable(vehicles_df), list(SCALED_FEATURES.values())
    )
    scaled_cols = {
        name: encoder.scaled(source) for name, source in SCALED_FEATURES.items()
    }
    return vehicles_df.withColumns(scaled_cols), encoder


def with_clusters(
    features_df: DataFrame, settings: Segmentation = Segmentation()
) -> DataFrame:
    """Add ``log_monetary``, the standardised features and ``cluster``.

    Vehicles with a null log spend are kept with a null cluster. Cluster IDs follow centroid order,
    most recently active first, so they do not depend on which initialisation was selected.
    """
    scaled_df, encoder = _standardise(features_df)
    centroids = (
        _fit_best_centroids(_filter_clusterable(scaled_df), encoder, settings)
        if encoder.learned_rows
        else []
    )
    return scaled_df.withColumn(
        "cluster", F.when(F.isnotnull("log_monetary"), _nearest_centroid(centroids))
    )


def with_tiers_and_clusters(
    features_df: DataFrame, settings: Segmentation = Segmentation()
) -> DataFrame:
    """Add rule-based tiers and k-means clusters, computing them concurrently."""
    bin_edges, clustered_df = run_concurrently(
        features_df.sparkSession,
        lambda: compute_bin_edges(features_df, settings.bins),
        lambda: with_clusters(features_df, settings),
    )
    return apply_bin_edges(clustered_df, bin_edges, settings.bins)


def _fit_best_centroids(
    points_df: DataFrame, encoder: Encoder, settings: Segmentation
) -> Centroids:
    vectors_df = build_training_vectors(points_df, encoder, "vehicle_id")

    def fit_kmeans(run_index: int) -> tuple[float, Centroids]:
        seed = derive_seed(settings.seed, run_index)
        model = KMeans(k=settings.clusters, seed=seed, maxIter=300, tol=1e-3).fit(
            vectors_df
        )
        # Round the cost: runs that reach the same solution can differ by floating-point error.
        cost = float(f"{model.summary.trainingCost:.9g}")
        return cost, sorted(centroid.tolist() for centroid in model.clusterCenters())

    fit_tasks = [partial(fit_kmeans, run_index) for run_index in range(settings.starts)]
    results = run_concurrently(
        points_df.sparkSession, *fit_tasks, at_once=settings.concurrent_fits
    )
    return min(results, key=lambda result: result[0])[1]


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = []
    for centroid in centroids:
        diffs = [F.col(name) - value for name, value in zip(SCALED_FEATURES, centroid)]
        distances.append(sum(diff * diff for diff in diffs))
    distance_array = F.array(*distances).cast("array<double>")
    return (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast(
        "int"
    )


def evaluate_clusters(
    clustered_df: DataFrame, settings: Segmentation = Segmentation()
) -> DataFrame:
    """Return one row with the sampled silhouette and the inertia over all clustered vehicles."""
    points_df = _filter_clusterable(clustered_df)
    inertia = F.count("*") * sum(F.var_pop(name) for name in SCALED_FEATURES)
    clusters_df = points_df.groupBy("cluster").agg(
        F.count("*").alias("size"), inertia.alias("scatter")
    )
    totals_df = clusters_df.agg(
        F.zeroifnull(F.sum("size")).alias("vehicles"),
        round_statistic(F.zeroifnull(F.sum("scatter")), 1).alias("inertia"),
    )
    return join_lookup(
        _compute_silhouette(points_df, "cluster", settings), totals_df, on=[]
    ).select("vehicles", "sample_size", "silhouette", "inertia")


def tier_silhouette(
    tiered_df: DataFrame, settings: Segmentation = Segmentation()
) -> DataFrame:
    """Return one row with the silhouette of the rule-based tiers in the k-means feature space."""
    points_df = _filter_clusterable(_standardise(tiered_df)[0])
    totals_df = points_df.agg(
        F.count("*").alias("vehicles"),
        F.count_distinct("asset_tier").cast("int").alias("tiers"),
    )
    return join_lookup(
        _compute_silhouette(points_df, "asset_tier", settings), totals_df, on=[]
    ).select("vehicles", "tiers", "silhouette")


def _compute_silhouette(
    df: DataFrame, group_col: str, settings: Segmentation
) -> DataFrame:
    return sampled_silhouette(
        df,
        "vehicle_id",
        group_col,
        list(SCALED_FEATURES),
        settings.silhouette_sample,
        settings.seed,
    )
