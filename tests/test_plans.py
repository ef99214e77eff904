"""Tests that distributed quantiles, ranks and lookup joins match single-node reference results."""

import math
import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwright.plans import scratch
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.ordering import with_position, with_rank_bin, with_running_totals
from fleetwright.plans.parallel import run_concurrently
from fleetwright.plans.quantiles import collect_quantiles, quantiles
from fleetwright.plans.sampling import sample_exact
from fleetwright.sources import filesystem
from tests.support import make_df, collect_rows, collect_sorted_rows


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "crowded_rows", [250_000, 2], ids=["two passes", "repeated narrowing"]
)
def test_quantiles_match_numpy_for_any_distribution(spark, crowded_rows):
    rng = random.Random(2)
    groups = {
        "spread": [
            rng.lognormvariate(5, 2) * rng.choice([1, 1, -1]) for _ in range(3000)
        ],
        "narrow": [1.7e9 + rng.random() ** 8 for _ in range(3000)] + [1.701e9],
        "tied": [89.9] * 1000 + [float(rng.randint(0, 200)) for _ in range(500)],
        "zeros": [0.0, -0.0, 1e-300, -1e-300, 0.0],
        "huge": [-1e300, 1e300, 3.0],
        None: [42.0],
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    records += [
        ("spread", None),
        ("spread", math.nan),
        ("tied", math.inf),
        ("valueless", None),
    ]
    probabilities = {f"q{i}": q for i, q in enumerate([0, 0.1, 1 / 3, 0.5, 0.99, 1])}
    df = make_df(spark, "g string, x double", records)
    result = collect_rows(quantiles(df, "x", probabilities, ["g"], "n", crowded_rows))
    assert {name: count for name, count, *_ in result} == {
        g: len(v) for g, v in groups.items()
    }
    for name, _, *actual in result:
        expected = np.quantile(groups[name], list(probabilities.values()))
        assert actual == pytest.approx(expected, rel=1e-13, abs=0)


def test_quantiles_of_all_null_column_are_null(spark):
    assert collect_quantiles(make_df(spark, "x double", [(None,)]), "x", 0.1, 0.9) == [
        None,
        None,
    ]


def test_positions_continue_across_partitions_and_restart_per_group(spark, as_if_large):
    rng = random.Random(3)
    records = [
        (rng.choice(["hot"] * 8 + ["rare", None]), rng.randint(0, 2), n)
        for n in range(2000)
    ]
    df = make_df(spark, "g string, v bigint, id bigint", records)
    ranked_df = with_position(df, [F.desc("v"), "id"], by=["g"])

    group_sizes = Counter(g for g, _, _ in records)
    positions = Counter()
    expected = []
    for group, _, row_id in sorted(records, key=lambda record: (-record[1], record[2])):
        positions[group] += 1
        expected.append((row_id, positions[group], group_sizes[group]))
    assert collect_sorted_rows(ranked_df, "id", "position", "population") == sorted(
        expected
    )
    assert len(ranked_df.inputFiles()) >= 8


def test_positions_are_stable_after_shuffle_output_loss(spark, as_if_large):
    ranked_df = with_position(spark.range(5000).repartition(7), [F.desc("id")]).orderBy(
        "id"
    )
    before = ranked_df.collect()
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert ranked_df.collect() == before == [(n, 5000 - n, 5000) for n in range(5000)]


def test_running_totals_continue_across_partitions(spark, as_if_large):
    weights = [n % 5 for n in range(1000)]
    df = make_df(spark, "id bigint, w bigint", enumerate(weights)).repartition(5)
    result = collect_sorted_rows(
        with_running_totals(df, ["id"], ["w"]), "id", "w_running", "w_total"
    )
    assert result == [
        (n, running, sum(weights)) for n, running in enumerate(accumulate(weights))
    ]


@pytest.mark.parametrize(
    "count, bins, sizes",
    [
        (1, 4, {1: 1}),
        (2, 4, {1: 1, 4: 1}),
        (6, 4, {1: 2, 2: 1, 3: 1, 4: 2}),
        (24, 10, {1: 3, 2: 2, 3: 2, 4: 3, 5: 2, 6: 2, 7: 3, 8: 2, 9: 2, 10: 3}),
    ],
)
def test_rank_bins_are_evenly_sized(spark, count, bins, sizes):
    binned_df = with_rank_bin(spark.range(count), "bin", ["id"], bins)
    assert dict(collect_rows(binned_df.groupBy("bin").count())) == sizes


def test_small_aggregate_of_large_table_is_broadcast_based_on_actual_size(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    df = spark.range(200_000).select((F.col("id") % 5).alias("city"))
    plan = get_final_plan(
        join_lookup(df, df.groupBy("city").count(), ["city"]).agg(F.sum("count"))
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_lookup_with_hot_key_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        }
    )
    skewed_key = F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id"))
    df = spark.range(0, 150_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = spark.range(150_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    joined_df = join_lookup(df, lookup_df, ["key"])
    summary_df = joined_df.groupBy("key").agg(F.max("id"), F.max("twice"))
    assert "skew=true" in get_final_plan(summary_df)
    assert joined_df.filter("twice = key * 2").count() == 150_000


def test_hot_key_is_salted_when_aqe_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(4000).withColumn("key", F.lit(1).cast("long"))
    joined_df = join_lookup(
        df, make_df(spark, "key bigint, value string", [(1, "a"), (2, "b")]), ["key"]
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, 1, "a") for row_id in range(4000)
    ]
    assert (
        max(Counter(collect_rows(joined_df.select(F.spark_partition_id()))).values())
        < 1500
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = scratch.materialize(source_df)
    files = scratch_df.inputFiles()
    scratch.release(source_df, scratch_df, scratch_df)
    assert source_df.count() == 3 and not any(
        filesystem.exists(spark, file) for file in files
    )
    with pytest.raises(ValueError):
        filesystem.remove_temporary_folder(spark, str(tmp_path / "own"))


def test_lookup_without_join_keys_attaches_single_row_or_nulls(spark):
    df = spark.range(2)
    lookup_df = make_df(spark, "a bigint, b string", [(5, "x")])
    assert collect_sorted_rows(join_lookup(df, lookup_df, on=[])) == [
        (0, 5, "x"),
        (1, 5, "x"),
    ]
    assert collect_sorted_rows(join_lookup(df, lookup_df.limit(0), on=[])) == [
        (0, None, None),
        (1, None, None),
    ]


def test_sample_depends_only_on_keys_and_seed(spark):
    df = spark.range(5000)
    sample = collect_sorted_rows(sample_exact(df, "id", 200, seed=1))
    assert len(sample) == 200
    assert (
        collect_sorted_rows(sample_exact(df.repartition(11), "id", 200, seed=1))
        == sample
    )
    assert collect_sorted_rows(sample_exact(df, "id", 200, seed=2)) != sample
    assert sample_exact(spark.range(30), "id", 200, seed=1).count() == 30


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(9).count())
        )
    assert counts == [9]
