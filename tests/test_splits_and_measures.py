"""Tests for train/test splits and model evaluation metrics."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetwright.models import evaluation, splits
from fleetwright.plans.sampling import uniform_hash
from tests import by_hand
from tests.support import make_df, collect_rows, collect_sorted_rows

SCORED_SCHEMA = "vehicle_id string, churned int, score double"


@pytest.mark.parametrize(
    "count, share, held_out", [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7)]
)
def test_holdout_size_is_rounded_up(spark, count, share, held_out):
    split_df = splits.holdout_split(spark.range(count), "id", share)
    assert splits.get_test_rows(split_df).count() == held_out


def test_split_depends_on_seed_not_partitioning_or_id_order(spark, as_if_large):
    def collect_test_ids(df, seed):
        return collect_sorted_rows(
            splits.get_test_rows(splits.holdout_split(df, "id", seed=seed)), "id"
        )

    test_ids = collect_test_ids(spark.range(4000), 42)
    assert collect_test_ids(spark.range(3999, -1, -1).repartition(5), 42) == test_ids
    assert collect_test_ids(spark.range(4000), 43) != test_ids
    assert all(
        150 < sum(row_id // 1000 == bucket for (row_id,) in test_ids) < 250
        for bucket in range(4)
    )


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_cutoff_search_matches_full_sort_even_within_hot_key(spark, monkeypatch, share):
    monkeypatch.setattr(splits, "_CELLS", 8)
    df = spark.range(5000).select(
        F.least("id", F.lit(2000)).cast("string").alias("key")
    )
    sorted_keys = [
        key
        for _, key in collect_sorted_rows(
            df.select(uniform_hash("split", 42, "key"), "key")
        )
    ]
    test_df = splits.get_test_rows(splits.holdout_split(df, "key", share))
    assert {key for (key,) in collect_rows(test_df, "key")} == set(
        sorted_keys[: round(5000 * share)]
    )


def test_duplicate_keys_are_assigned_to_same_split(spark):
    split_df = splits.holdout_split(
        spark.range(300).select((F.col("id") % 41).alias("key")), "key"
    )
    assert split_df.distinct().count() == 41


@pytest.mark.parametrize(
    "count, positives, places",
    [
        (11, 4, {0: 2, 1: 1}),
        (503, 251, {0: 51, 1: 50}),
        (20, 1, {0: 4}),
        (5, 5, {1: 1}),
    ],
)
def test_stratified_split_allocates_test_rows_proportionally(
    spark, count, positives, places
):
    df = spark.range(count).withColumn("label", (F.col("id") < positives).cast("int"))
    test_df = splits.get_test_rows(splits.stratified_split(df, "id", "label"))
    assert dict(collect_rows(test_df.groupBy("label").count())) == places


def test_regression_metrics(spark):
    def compute_metrics(pairs):
        df = make_df(spark, "actual double, guess double", pairs)
        return collect_rows(evaluation.regression_metrics(df, "actual", {"m": "guess"}))

    pairs = [(0.0, 10.0), (100.0, 110.0), (200.0, 180.0), (math.nan, 1.0), (None, 1.0)]
    assert compute_metrics(pairs) == [("m", 3, 10.0, 14.14, 13.33, 0.97)]
    assert compute_metrics([(0.0, 0.125), (0.0, 0.125)]) == [
        ("m", 2, None, 0.12, 0.12, None)
    ]
    assert compute_metrics([]) == [("m", 0, None, None, None, None)]


def test_classification_metrics(spark):
    df = make_df(
        spark, SCORED_SCHEMA, zip("abcde", [1, 0, 1, 0, 1], [0.9, 0.5, 0.5, 0.1, None])
    )

    def compute_metrics(df, threshold):
        return collect_rows(
            evaluation.classification_metrics(df, "score", "churned", threshold)
        )

    assert compute_metrics(df, 0.5) == [(2, 1, 0, 1, 0.875, 0.75, 0.667, 1.0, 0.8)]
    assert compute_metrics(df, 0.95) == [(0, 0, 2, 2, 0.875, 0.5, 0.0, 0.0, 0.0)]
    assert compute_metrics(df.where("churned = 0"), 0.5) == [
        (0, 1, 0, 1, None, 0.5, 0.0, 0.0, 0.0)
    ]


def test_auc_per_group_matches_pairwise_reference(spark, as_if_large):
    rng = random.Random(8)
    records = [
        (rng.choice("aaab"), rng.randint(0, 1), rng.choice([0.5, rng.random()]))
        for _ in range(1500)
    ]
    df = make_df(spark, "model string, churned int, score double", records)
    result = evaluation.classification_metrics(
        df, "score", "churned", by=["model"], places=None
    )
    expected = {
        model: by_hand.auc(group.churned, group.score)
        for model, group in by_hand.to_pandas(df).groupby("model")
    }
    assert dict(collect_rows(result, "model", "auc")) == pytest.approx(
        expected, abs=1e-12
    )


def test_undefined_rates_are_null_without_positive_labels(spark):
    df = make_df(spark, SCORED_SCHEMA, [("a", 0, 0.7), ("b", 0, 0.2)])
    roc_df = evaluation.roc_curve(df, "score", "churned")
    assert collect_sorted_rows(roc_df) == [
        (0, None, 0.0, None),
        (1, 0.7, 0.5, None),
        (2, 0.2, 1.0, None),
    ]
    lift_df = evaluation.decile_lift(df, "score", "churned")
    assert collect_rows(lift_df) == [
        (1, 1, 0, 0.7, 0.0, None, None),
        (10, 1, 0, 0.2, 0.0, None, None),
    ]
