"""Permutation importance: how much of a model's AUC depends on each of its raw features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.exact import round_statistic
from fleetwright.models.classifiers import PROBABILITY_COL, Classifier, TreeClassifier
from fleetwright.models.evaluation import classification_metrics
from fleetwright.plans.ordering import top_ranked, with_position
from fleetwright.plans.parallel import estimate_partition_count
from fleetwright.plans.sampling import uniform_hash
from fleetwright.plans.scratch import materialize
from fleetwright.plans.summaries import over_global_window


def build_permuted_variants(
    vehicles: DataFrame, columns: Sequence[str], n_repeats: int, seed: int
) -> DataFrame:
    """Return a copy of the vehicles per ``feature`` and ``repeat``, with that feature permuted.

    Repeat 0, with a null feature, is the unpermuted baseline. Each repeat numbers the vehicles in
    its own random order; a vehicle then takes the value of the donor row at the same position.
    """
    repeat = F.col("repeat")
    replicated = _replicate_with_positions(vehicles, columns, n_repeats, seed)
    baseline = replicated.filter(repeat == 0).select("position", "churned", *columns)
    donor_cols = [F.col(name).alias(f"donated_{name}") for name in columns]
    joined = replicated.select("position", repeat, *donor_cols).join(
        baseline, "position"
    )

    swapped_idx = F.col("swapped")
    column_indices = F.when(repeat > 0, F.sequence(F.lit(0), F.lit(len(columns) - 1)))
    input_cols = [
        F.when(swapped_idx == i, F.col(f"donated_{name}"))
        .otherwise(F.col(name))
        .alias(name)
        for i, name in enumerate(columns)
    ]
    feature = F.get(F.lit(list(columns)), swapped_idx).alias("feature")
    variants = joined.withColumn("swapped", F.explode_outer(column_indices))
    return variants.select(feature, repeat, "churned", *input_cols)


def score_permuted_variants(
    vehicles: DataFrame, classifier: Classifier, n_repeats: int, seed: int
) -> DataFrame:
    """Return ``feature``, ``repeat``, ``churned`` and the score of each permuted variant.

    See :func:`build_permuted_variants`. Tree models score all variants of a vehicle together,
    since most of them share the original row's decision path.
    """
    columns = classifier.encoder.columns
    if isinstance(classifier, TreeClassifier):
        replicated = _replicate_with_positions(vehicles, columns, n_repeats, seed)
        return classifier.score_swaps(replicated, "position", "repeat", "churned")
    scored = classifier.score(
        build_permuted_variants(vehicles, columns, n_repeats, seed)
    )
    return scored.select("feature", "repeat", "churned", PROBABILITY_COL)


def permutation_importance(
    vehicles: DataFrame, classifier: Classifier, n_repeats: int = 5, seed: int = 42
) -> DataFrame:
    """Return the mean and standard deviation of each feature's AUC drop, most important first.

    All variants are scored in one pass, and all their AUCs come from one ranking.
    """
    columns = classifier.encoder.columns
    scored = score_permuted_variants(vehicles, classifier, n_repeats, seed)
    aucs = classification_metrics(
        scored, PROBABILITY_COL, "churned", by=["feature", "repeat"], places=None
    )
    is_permuted = F.col("repeat") > 0
    baseline_auc = over_global_window(F.max(F.when(~is_permuted, F.col("auc"))))
    auc_drops = (
        aucs.withColumn("loss", baseline_auc - F.col("auc"))
        .filter(is_permuted)
        .groupBy("feature")
        .agg(
            round_statistic(F.avg("loss"), 4).alias("auc_drop"),
            round_statistic(F.stddev_pop("loss"), 4).alias("std"),
        )
    )
    return top_ranked(
        auc_drops, "importance_rank", [F.desc("auc_drop"), "feature"], len(columns)
    )


def _replicate_with_positions(
    vehicles: DataFrame, columns: Sequence[str], n_repeats: int, seed: int
) -> DataFrame:
    """Replicate the vehicles per ``repeat`` (from 0), with a random ``position`` in each repeat."""
    base = materialize(vehicles.select("vehicle_id", "churned", *columns))
    replicated = base.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats)))
    )
    sort_keys = [uniform_hash("shuffle", seed, "repeat", "vehicle_id"), "vehicle_id"]
    numbered = with_position(replicated, sort_keys, by=["repeat"])
    # Size the partitions for the row expansion and scoring that follow. Those tasks are long, so
    # round up to a multiple of the core count to avoid idle cores in a partial last wave.
    n_cores = vehicles.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(
        estimate_partition_count(base, growth=n_repeats * len(columns)) / n_cores
    )
    return numbered.repartition(n_waves * n_cores, "position")
