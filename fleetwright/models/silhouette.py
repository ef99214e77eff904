"""Silhouette score of a clustering, using Euclidean distance.

MLlib's evaluator uses squared distances, which give a different, more optimistic score. Euclidean
distances must be computed pairwise, so the metric is defined on a fixed-size sample: its cost does
not grow with the table, and its sampling error is about 0.004 at 5,000 points.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import round_statistic
from fleetwright.plans.parallel import ensure_parallelism
from fleetwright.plans.sampling import sample_exact
from fleetwright.plans.scratch import materialize

# The sample is broadcast, and a task holds the distances from one block of points to all of it.
MAX_SAMPLE_SIZE = 100_000
_BLOCK_SIZE = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sampled_silhouette(
    df: DataFrame,
    key: str,
    cluster_col: str,
    features: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Return one row with ``sample_size`` and the mean ``silhouette`` (null below two clusters)."""
    if not 0 < sample_size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"the sample size must lie between 1 and {MAX_SAMPLE_SIZE}")
    sample = materialize(
        sample_exact(
            df.select(key, cluster_col, *features), key, sample_size, seed
        ).select(
            key,
            F.col(cluster_col).cast("string").alias("group"),
            F.array(*features).alias("point"),
        )
    )
    clusters: dict[str, list[list[float]]] = {}
    for _, label, point in sample.take(sample_size):
        clusters.setdefault(label, []).append(point)
    clusters_bc = df.sparkSession.sparkContext.broadcast(
        {label: np.array(members) for label, members in clusters.items()}
    )

    @F.pandas_udf("double")
    def silhouette_udf(labels: pd.Series, points: pd.Series) -> pd.Series:
        return pd.Series(
            _silhouette_scores(
                labels.to_numpy(), np.stack(points.to_numpy()), clusters_bc.value
            )
        )

    score = (
        silhouette_udf("group", "point")
        if len(clusters) > 1
        else F.lit(None).cast("double")
    )
    return (
        ensure_parallelism(sample, key)
        .select(score.alias("score"))
        .agg(
            F.count("*").alias("sample_size"),
            round_statistic(F.avg("score"), 3).alias("silhouette"),
        )
    )


def _sum_distances(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    sums = []
    for start in range(0, len(points), _BLOCK_SIZE):
        diffs = points[start : start + _BLOCK_SIZE, None, :] - members
        sums.append(np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs)).sum(axis=1))
    return np.concatenate(sums)


def _silhouette_scores(
    labels: np.ndarray, points: np.ndarray, clusters: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return each point's silhouette; 0 in a singleton cluster or if both mean distances are 0."""
    intra_dist = np.full(len(points), np.nan)
    inter_dist = np.full(len(points), np.inf)
    for label, members in clusters.items():
        sums = _sum_distances(points, members)
        in_cluster = labels == label
        if len(members) > 1:
            intra_dist[in_cluster] = sums[in_cluster] / (len(members) - 1)
        inter_dist[~in_cluster] = np.minimum(
            inter_dist[~in_cluster], sums[~in_cluster] / len(members)
        )
    with np.errstate(invalid="ignore"):
        return np.nan_to_num(
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
        )
